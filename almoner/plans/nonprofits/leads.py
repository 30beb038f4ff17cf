"""Which new funders an organisation should approach, learned from who has funded whom.

Funders are grouped into ``circles``. The model expects an organisation's next funder to come either from the circle of
one of its present funders or from anywhere, and in both cases in proportion to the funder's number of recipients. A
funder's score is that chance.

Within a circle, and among all funders, every organisation thus prefers the same ones. Only the heads of those lists can
be among its best, so the leads are exact although each link makes no more than a dozen or two candidates.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, row_number

from almoner.functions.clock import day
from almoner.operators.ranking import with_global_row_number
from almoner.operators.reshape import union_all
from almoner.operators.skew import salted_join
from almoner.plans.nonprofits.circles import FundingNetwork
from almoner.sources.scratch import materialize, working_copies
from almoner.sources.warehouse import Warehouse

MODEL_TABLE = "models.funder_circles"

# The chance that the next funder comes from the circle of a present one.
LOYALTY = 0.5

# The candidates of an organisation with very many funders are listed in parts of this size.
FUNDERS_PER_PART = 10_000


def recommend_funders(
    warehouse: Warehouse, grants: DataFrame, before: date, leads: int
) -> DataFrame:
    """Store the model, and give each recipient its ``leads`` best funders other than itself and those it has had.

    Only grants between two different organisations that were awarded ``before`` the day play a part.
    """
    past = grants.filter(
        (col("awarded_on") < day(before)) & (col("org_id") != col("funder_id"))
    )
    network = FundingNetwork(materialize(past.select("org_id", "funder_id").distinct()))
    with working_copies():
        funders = warehouse.replace(MODEL_TABLE, network.funder_circles())
    scored = (
        union_all(
            candidates(network, funders, leads),
            network.links.withColumn("taken", lit(True)),
        )
        .groupBy("org_id", "funder_id")
        .agg(F.max("score").alias("score"), count("taken").alias("taken"))
        .filter("taken = 0 AND org_id <> funder_id")
    )
    # Every task drops its own also-rans before the shuffle.
    rank = row_number().over(
        Window.partitionBy("org_id").orderBy(desc("score"), "funder_id")
    )
    return scored.select(
        "org_id", "funder_id", rank.alias("lead_rank"), "score"
    ).filter(col("lead_rank") <= leads)


def candidates(network: FundingNetwork, funders: DataFrame, leads: int) -> DataFrame:
    """For each organisation, so many funders from the head of each of its lists that ``leads`` must be new to it.

    On the list of all funders a ``score`` leaves out the circle's share. Where that share matters, the funder is at
    the head of the circle's list too.
    """

    def on_both_lists(rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "list",
            expr("explode(array(struct(circle), struct(string(NULL) AS circle)))"),
        )

    listed = with_global_row_number(
        on_both_lists(funders), "position", "list", desc("degree"), "funder_id"
    )
    lists = listed.groupBy("list").agg(
        F.min("position").alias("first"),
        F.max("position").alias("last"),
        F.sum("degree").alias("volume"),
    )
    ties = materialize(
        on_both_lists(network.labelled(funders)).groupBy("org_id", "list").count()
    )
    totals = ties.filter("list.circle IS NULL").selectExpr("org_id", "count AS total")
    heads = network.labelled(totals, salted_join(ties, lists, ["list"])).selectExpr(
        "org_id",
        f"IF(list.circle IS NULL, 0, {LOYALTY}D * count / total / volume) + {1 - LOYALTY}D / {network.size} AS rate",
        "first",
        f"least(last, first + count + {leads}) AS last",
    )
    parts = heads.withColumn(
        "first", expr(f"explode(sequence(first, last, {FUNDERS_PER_PART}))")
    )
    positions = parts.repartition("org_id", "first").selectExpr(
        "org_id",
        "rate",
        f"explode(sequence(first, least(last, first + {FUNDERS_PER_PART - 1}))) AS position",
    )
    chosen = salted_join(
        materialize(positions),
        listed.select("position", "funder_id", "degree"),
        ["position"],
    )
    return chosen.selectExpr("org_id", "funder_id", "rate * degree AS score")
