"""Community detection on the funding network: groups funders with common recipients by maximising bipartite modularity.

Label propagation alternates between organisations and funders. Each node joins the community (``circle``) where its
edge count most exceeds the null model's expectation (Barber, 2007), and small communities merge into larger ones by the
same criterion. Each step joins every edge to one label and never self-joins the edges, so the cost is linear in the
number of edges regardless of node degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from almoner.operators.reshape import union_all
from almoner.operators.skew import find_hot_keys, salted_join
from almoner.sources.scratch import materialize

# Modularity resolution: edge counts must exceed this multiple of the expected count. Higher values shrink communities.
RESOLUTION = 4
MERGE_ROUNDS = 2

ORGANISATION, FUNDER = "org_id", "funder_id"


class FundingNetwork:
    """Bipartite graph of materialised, distinct (``org_id``, ``funder_id``) edges.

    Label DataFrames map each node ID to its community (``circle``) and ``degree``.
    """

    def __init__(self, edges: DataFrame):
        self.links = edges
        self.size = max(edges.count(), 1)
        self._hot = {
            side: find_hot_keys(edges, [side]) for side in (ORGANISATION, FUNDER)
        }
        self._degrees = {
            side: materialize(edges.groupBy(side).agg(count("*").alias("degree")))
            for side in self._hot
        }

    def funder_circles(self) -> DataFrame:
        """Detect communities and return the funder labels.

        Each organisation is seeded with the ID of one of its funders, chosen by hash. Hub funders are chosen last,
        because a funder connected to nearly every organisation would collapse them into one community.
        """
        edges = self.labelled(
            self._degrees[FUNDER].toDF(FUNDER, "volume"),
            self.labelled(self._degrees[ORGANISATION]),
        )
        seed = expr(
            f"max(struct({self._by_chance('degree')} < 1, xxhash64(funder_id), funder_id)).funder_id"
        )
        org_labels = materialize(
            edges.groupBy(ORGANISATION, "degree").agg(seed.alias("circle"))
        )
        funder_labels = self._adopted(org_labels, FUNDER)
        for _ in range(MERGE_ROUNDS):
            org_labels = self._adopted(
                self._merged(funder_labels, org_labels), ORGANISATION
            )
            funder_labels = self._adopted(org_labels, FUNDER)
        return funder_labels

    def labelled(self, labels: DataFrame, edges: DataFrame | None = None) -> DataFrame:
        """Join the edges to the labels of either their funder or their organisation endpoint."""
        side = FUNDER if FUNDER in labels.columns else ORGANISATION
        return salted_join(
            self.links if edges is None else edges, labels, [side], hot=self._hot[side]
        )

    def _adopted(self, labels: DataFrame, side: str) -> DataFrame:
        """Propagate labels to ``side`` from the opposite side, breaking ties by lowest community ID."""
        votes = self.labelled(labels.drop("degree")).groupBy(side, "circle").count()
        votes = salted_join(
            materialize(self.labelled(self._degrees[side], votes)),
            _community_volumes(labels),
            ["circle"],
        )
        best_community = expr(
            f"min(struct({self._by_chance('degree')} - count, circle)).circle AS circle"
        )
        return materialize(votes.groupBy(side, "degree").agg(best_community))

    def _merged(self, funder_labels: DataFrame, org_labels: DataFrame) -> DataFrame:
        """Merge each community into the neighbour with the highest modularity gain and return the funder labels.

        A merge requires a positive gain and a neighbour with a larger volume, or an equal volume and a higher ID.
        """
        edges = self.labelled(
            org_labels.selectExpr("org_id", "circle AS other"),
            self.labelled(funder_labels),
        )
        cut_edges = edges.filter("circle <> other").selectExpr(
            "stack(2, circle, other, other, circle) AS (own, circle)"
        )
        volumes = materialize(_community_volumes(union_all(funder_labels, org_labels)))
        cut_edges = salted_join(
            materialize(cut_edges.groupBy("own", "circle").count()), volumes, ["circle"]
        )
        cut_edges = salted_join(cut_edges, volumes.toDF("own", "own_volume"), ["own"])
        target = expr(
            f"min(struct({self._by_chance('own_volume')} - count AS loss, circle, volume)) AS closest"
        )
        merges = (
            cut_edges.groupBy("own", "own_volume")
            .agg(target)
            .selectExpr("own", "own_volume", "closest.*")
        )
        merges = merges.filter(
            "loss < 0 AND (volume > own_volume OR volume = own_volume AND circle > own)"
        )
        merged = salted_join(
            funder_labels,
            merges.selectExpr("own AS circle", "circle AS joined"),
            ["circle"],
            "left",
        )
        return materialize(
            merged.selectExpr(FUNDER, "degree", "coalesce(joined, circle) AS circle")
        )

    def _by_chance(self, degree_column: str) -> str:
        return f"{RESOLUTION} * double({degree_column}) * volume / {self.size}"


def _community_volumes(labels: DataFrame) -> DataFrame:
    """Compute each community's ``volume``, the sum of its members' degrees."""
    return labels.groupBy("circle").agg(F.sum("degree").alias("volume"))
