"""Candidate generation and field-level comparison for linking prospects to contacts.

A candidate matches on email, phone, or both name parts, either or both of which may be misspelled or an initial. For a
prospect with only one name part, a match on that part and the postal code is sufficient.

Blocking avoids pairing a prospect with every contact that shares a value. Typos are resolved first, across distinct
names, using deletion variants. Each prospect name variant is then joined to contacts on every combination of exact
values. Contacts in a block with the same missing fields score the same, unless they match on more fields and so also
belong to a narrower block. One representative per group is therefore enough, and a common name, phone or postal code
costs no more than a rare one. An email or phone that is unique to one contact needs no narrower blocks.

Blocks hold only prospect and contact surrogate keys. Fields are joined back once for each pair that shares a detail
field (email, phone or postal code). The other candidates match on name only, and their number per prospect grows with
the contact table. They are computed and materialized once per distinct name, and expanded per prospect only within a
task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    get,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract,
    shiftright,
    transform,
    when,
    xxhash64,
)

from almoner.functions.text import (
    normalize_name,
    is_one_edit_apart,
    normalize_postal_code,
    normalize_email,
    normalize_phone,
)
from almoner.operators.bloom import split_by_bloom_filter
from almoner.operators.reshape import union_all
from almoner.operators.similarity import find_single_edit_pairs
from almoner.operators.skew import find_hot_keys, salted_join
from almoner.sources.scratch import materialize, materialize_result

NAME_FIELDS = ("given", "family")
DETAIL_FIELDS = ("email", "phone", "area")
COMPARED_FIELDS = (*NAME_FIELDS, *DETAIL_FIELDS)

# An agreement is a bit-packed integer holding each field's index in AGREEMENT_LEVELS. A missing field has level None.
AGREEMENT_LEVELS = (None, "equal", "initial", "typo", "different")
LEVEL_BITS = 3
LEVEL_MASK = (1 << LEVEL_BITS) - 1
FIELD_BIT_OFFSETS = {field: LEVEL_BITS * i for i, field in enumerate(COMPARED_FIELDS)}

# Normalized form of the placeholder entered for a missing name.
MISSING_NAME = "na"

# Maximum number of ways to parse a full name into given and family names.
MAX_NAME_PARSES = 2


def build_contact_profiles(contacts: DataFrame) -> DataFrame:
    """Return distinct (``contact_id``, ``profile``) rows, with a ``person`` surrogate key assigned in that order."""
    profile = _build_profile(
        col("first_name"), col("last_name"), col("phone"), "mailing_postal_code"
    )
    profiles = (
        contacts.filter("contact_id IS NOT NULL")
        .select("contact_id", profile.alias("profile"))
        .distinct()
    )
    return profiles.orderBy("contact_id", "profile").withColumn(
        "person", monotonically_increasing_id()
    )


def build_prospect_profiles(prospects: DataFrame) -> DataFrame:
    """Return each distinct ``record`` with a ``prospect`` surrogate key and one profile per name parse in ``readings``.

    The input requires ``full_name``, ``email`` and ``zip`` columns; ``phone`` is optional.
    """
    prospect_id = monotonically_increasing_id().alias("prospect")
    return prospects.distinct().select(
        prospect_id,
        F.struct("*").alias("record"),
        _name_parses(prospects).alias("readings"),
    )


def compare_candidates(
    prospects: DataFrame, contacts: DataFrame, contact_count: int
) -> DataFrame:
    """Return each ``prospect`` with its ``candidates`` and its ``by_chance`` agreement with a random contact.

    Each candidate holds a ``person`` key, the number of equivalent contacts (``alike``), and the ``agreement`` of the
    best name parse. The inputs come from ``build_prospect_profiles`` and ``build_contact_profiles`` and must be
    materialized so that their surrogate keys are stable. Name-only candidates are repeated for every prospect with
    that name, so reduce the result before materializing or shuffling it.
    """
    spark = contacts.sparkSession
    name_hashes = transform(
        "readings", lambda profile: _null_safe_hash(profile, NAME_FIELDS)
    )
    prospects = prospects.select(
        "prospect", xxhash64(name_hashes).alias("name"), "readings"
    )
    known = materialize(
        _group_representatives(_contact_name_variants(contacts), "names")
    )
    variant_matches = materialize_result(
        spark,
        lambda: _match_name_variants(_explode_name_parses(prospects), contacts, known),
    )
    name_candidates = materialize_result(
        spark,
        lambda: _name_only_candidates(
            _explode_name_parses(prospects, "name"), variant_matches, known
        ),
    )
    detail_candidates = materialize_result(
        spark,
        lambda: _compare_detail_candidates(
            prospects, contacts, variant_matches, contact_count
        ),
    )

    # Exclude name matches that share a detail field: they also represent a narrower block and were compared in full.
    name_only = F.filter(
        "namesakes",
        lambda candidate: ~array_contains("close.person", candidate["person"]),
    )
    name_only = transform(
        name_only,
        lambda candidate: candidate.withField(
            "agreement", _clear_missing_field_bits(candidate["agreement"])
        ),
    )
    candidates = concat("close", coalesce(name_only, array())).alias("candidates")
    return salted_join(detail_candidates, name_candidates, ["name"], "left").select(
        "prospect", "by_chance", candidates
    )


def decode_agreement_levels(agreement: int) -> tuple[str | None, ...]:
    """Unpack an agreement into one level per compared field."""
    return tuple(
        AGREEMENT_LEVELS[(agreement >> shift) & LEVEL_MASK]
        for shift in FIELD_BIT_OFFSETS.values()
    )


def agreement_level_index(agreement: Column, field: str) -> Column:
    """Extract one field's ``AGREEMENT_LEVELS`` index from a packed agreement."""
    return shiftright(agreement, FIELD_BIT_OFFSETS[field]).bitwiseAND(LEVEL_MASK)


def _name_only_candidates(
    parses: DataFrame, variant_matches: DataFrame, known: DataFrame
) -> DataFrame:
    """Return the name-only candidates for each ``name``, compared as if the prospect's detail fields all differed."""
    full_names = parses.filter(
        "profile.given IS NOT NULL AND profile.family IS NOT NULL"
    )
    full_names = full_names.select(
        "name", "reading", _null_safe_hash(col("profile"), NAME_FIELDS).alias("written")
    ).distinct()
    name_blocks = materialize(
        full_names.join(variant_matches, "written").selectExpr(
            "name", "reading", "names AS block", "kinds"
        )
    )
    detail_mismatch_bits = sum(
        _encode_agreement_level(field, "different") for field in DETAIL_FIELDS
    )

    def min_from_first_matching_parse(column: str) -> Column:
        min_per_parse = (
            expr(f"min({column}) FILTER (WHERE reading = {i})")
            for i in range(MAX_NAME_PARSES)
        )
        return coalesce(*min_per_parse).alias(column)

    return (
        salted_join(name_blocks, known.withColumnRenamed("names", "block"), ["block"])
        .select(
            "name",
            "reading",
            "person",
            "alike",
            _clear_missing_field_bits(col("kinds") + detail_mismatch_bits).alias(
                "agreement"
            ),
        )
        .repartition("name")
        .groupBy("name", "person")
        .agg(
            min_from_first_matching_parse("alike"),
            min_from_first_matching_parse("agreement"),
        )
        .groupBy("name")
        .agg(collect_list(F.struct("person", "alike", "agreement")).alias("namesakes"))
    )


def _compare_detail_candidates(
    prospects: DataFrame,
    contacts: DataFrame,
    variant_matches: DataFrame,
    contact_count: int,
) -> DataFrame:
    """Return each prospect with the candidates that share a detail field (``close``) and its ``by_chance`` agreement."""
    parses = _explode_name_parses(prospects, "prospect")
    pair_ids = materialize_result(
        contacts.sparkSession,
        lambda: _candidate_pairs(parses, contacts, variant_matches, contact_count),
    )
    pairs = salted_join(pair_ids, contacts, ["person"], "left").join(
        prospects, "prospect"
    )
    parse_scores = []
    for parse_index in range(MAX_NAME_PARSES):
        group_size, prospect_profile, agreement_col = (
            col(f"alike_{parse_index}"),
            get("readings", parse_index),
            f"agreement_{parse_index}",
        )
        agreement = sum(
            _compare_field(field, prospect_profile[field], col("profile")[field])
            for field in COMPARED_FIELDS
        )
        # A prospect hashed to an empty sampling bucket has no contact, so fall back to its first parse.
        is_applicable = group_size.isNotNull() | (
            col("by_chance") & lit(parse_index == 0)
        )
        pairs = pairs.withColumn(agreement_col, when(is_applicable, agreement))
        name_mismatches = (
            agreement_level_index(col(agreement_col), field)
            == AGREEMENT_LEVELS.index("different")
            for field in NAME_FIELDS
        )
        mismatch_count = sum(mismatch.cast("int") for mismatch in name_mismatches)
        score_fields = {
            "misfits": mismatch_count,
            "reading": lit(parse_index),
            "alike": group_size,
            "agreement": col(agreement_col),
        }
        parse_scores.append(
            when(
                is_applicable,
                F.struct(*(value.alias(name) for name, value in score_fields.items())),
            )
        )
    pairs = pairs.withColumns(
        {
            "best": least(*parse_scores),
            "gaps": _missing_field_mask(get("readings", 0), DETAIL_FIELDS),
        }
    )
    pairs = pairs.select(
        "prospect",
        "name",
        "gaps",
        "by_chance",
        "person",
        "best.alike",
        "best.agreement",
    )
    return pairs.groupBy("prospect", "name", "gaps").agg(
        expr("min(agreement) FILTER (WHERE by_chance) AS by_chance"),
        expr(
            "collect_list(struct(person, alike, agreement)) FILTER (WHERE NOT by_chance) AS close"
        ),
    )


def _candidate_pairs(
    parses: DataFrame,
    contacts: DataFrame,
    variant_matches: DataFrame,
    contact_count: int,
) -> DataFrame:
    """Return candidate and randomly sampled key pairs, with the minimum ``alike`` count for each matching parse."""
    prospect_blocks, contact_blocks = _detail_blocks(parses, contacts, variant_matches)

    def assign_sampling_buckets(df: DataFrame, side: str) -> DataFrame:
        bucket = pmod(xxhash64(lit(side), "profile"), lit(contact_count // 4 + 1))
        return df.withColumn("block", bucket).drop("profile")

    representatives = _group_representatives(
        union_all(contact_blocks, assign_sampling_buckets(contacts, "contact")), "block"
    )
    sampling_blocks = assign_sampling_buckets(
        parses.filter("reading = 0"), "prospect"
    ).withColumn("by_chance", lit(True))
    min_group_sizes = (
        expr(f"min(alike) FILTER (WHERE reading = {i}) AS alike_{i}")
        for i in range(MAX_NAME_PARSES)
    )
    return (
        salted_join(
            union_all(
                prospect_blocks.withColumn("by_chance", lit(False)), sampling_blocks
            ),
            representatives,
            ["block"],
            "left",
        )
        .filter("by_chance OR person IS NOT NULL")
        .groupBy("prospect", "person", "by_chance")
        .agg(*min_group_sizes)
    )


def _group_representatives(contact_blocks: DataFrame, key: str) -> DataFrame:
    """Return a representative ``person`` and the group size (``alike``) per key and missing-field mask (``gaps``)."""
    return contact_blocks.groupBy(key, "gaps").agg(
        F.min("person").alias("person"), count("*").alias("alike")
    )


def _explode_name_parses(prospects: DataFrame, *passthrough_cols: str) -> DataFrame:
    return prospects.select(
        *passthrough_cols, posexplode("readings").alias("reading", "profile")
    )


def _name_parses(prospects: DataFrame) -> Column:
    """Build one profile per name parse. Order is ambiguous without a comma, and a single token may be either part."""
    phone = col("phone") if "phone" in prospects.columns else lit(None).cast("string")
    name = col("full_name")
    null_string = lit(None).cast("string")

    def parse_profile(pattern: str, given: int, family: int) -> Column:
        return _build_profile(
            *(regexp_extract(name, pattern, group) for group in (given, family)),
            phone,
            "zip",
        )

    token = when(normalize_name(name) != MISSING_NAME, name)
    multi_token_parses = array(
        parse_profile(r"\A\s*+(\S++)\s++(.*)", 1, 2),
        parse_profile(r"\A(.*)\s(\S++)\s*+\z", 2, 1),
    )
    single_token_parses = array(
        _build_profile(token, null_string, phone, "zip"),
        _build_profile(null_string, token, phone, "zip"),
    )
    return (
        when(name.contains(","), array(parse_profile(r"\A([^,]*+),(.*)", 2, 1)))
        .when(name.rlike(r"\S\s++\S"), multi_token_parses)
        .otherwise(array_distinct(single_token_parses))
    )


def _build_profile(
    given: Column, family: Column, phone: Column, postal_code_col: str
) -> Column:
    names = normalize_name(given), normalize_name(family)
    values = (
        *names,
        normalize_email("email"),
        normalize_phone(phone),
        normalize_postal_code(postal_code_col),
    )
    return F.struct(
        *(value.alias(field) for field, value in zip(COMPARED_FIELDS, values))
    )


def _explode_identifiers(df: DataFrame) -> DataFrame:
    """Return one row per non-null identifier (email or phone), using its hash as the ``block`` key."""
    identifiers = df.withColumn(
        "block", explode(array("profile.email", "profile.phone"))
    )
    return identifiers.filter("block IS NOT NULL").withColumn(
        "block", xxhash64("block")
    )


def _ambiguous_identifiers(contacts: DataFrame) -> DataFrame:
    """Return the hashes (``handle``) of identifiers shared by multiple contacts, plus the hash of a null identifier."""
    shared = (
        _explode_identifiers(contacts)
        .groupBy("block")
        .count()
        .filter("count > 1")
        .selectExpr("block AS handle")
    )
    null_hash = contacts.sparkSession.range(0, 1, numPartitions=1).selectExpr(
        "xxhash64(string(NULL))"
    )
    return materialize(shared.union(null_hash))


def _detail_blocks(
    parses: DataFrame, contacts: DataFrame, variant_matches: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the detail-field blocking keys (``block``) for prospect name parses and for contacts.

    Few name variants co-occur with a given detail value. Bloom filters prune the rest before they are materialized or
    shuffled.
    """
    ambiguous_identifiers = _ambiguous_identifiers(contacts)
    block = xxhash64("names", "details").alias("block")
    has_partial_name = expr("profile.given IS NULL OR profile.family IS NULL")
    prospect_keys = _with_detail_blocking_keys(
        _prospect_name_variants(parses), ambiguous_identifiers, has_partial_name
    )
    prospect_keys = materialize(
        prospect_keys.selectExpr("prospect", "reading", "names AS written", "details")
    )
    contact_blocks, _ = split_by_bloom_filter(
        _with_detail_blocking_keys(
            _contact_name_variants(contacts), ambiguous_identifiers, lit(True)
        ),
        prospect_keys,
        "details",
    )
    contact_blocks = materialize(contact_blocks.select("person", "gaps", block))

    prospect_blocks = salted_join(prospect_keys, variant_matches, ["written"]).select(
        "prospect", "reading", block
    )
    prospect_blocks, _ = split_by_bloom_filter(prospect_blocks, contact_blocks, "block")
    prospect_blocks = materialize(
        prospect_blocks.unionByName(_explode_identifiers(parses).drop("profile"))
    )
    identifier_blocks = _explode_identifiers(_with_missing_field_mask(contacts)).select(
        contact_blocks.columns
    )
    contact_blocks, _ = split_by_bloom_filter(
        contact_blocks.unionByName(identifier_blocks), prospect_blocks, "block"
    )
    return prospect_blocks, contact_blocks


def _contact_name_variants(contacts: DataFrame) -> DataFrame:
    given = col("profile.given")
    return _explode_name_variants(
        _with_missing_field_mask(contacts),
        array(given, _to_initial(given)),
        array("profile.family"),
    )


def _prospect_name_variants(parses: DataFrame) -> DataFrame:
    return _explode_name_variants(
        parses, array("profile.given"), array("profile.family")
    )


def _match_name_variants(
    parses: DataFrame, contacts: DataFrame, known: DataFrame
) -> DataFrame:
    """Map prospect name variants (``written``) to contact variants (``names``), with their agreement bits (``kinds``).

    Each name part expands to its exact value, its initial, and its single-edit variants among contacts. Most
    combinations match no contact and are pruned by a Bloom filter before any shuffle.
    """

    def unpivot_names(df: DataFrame, is_contact: bool) -> DataFrame:
        stack_expr = "stack(2, 'given', profile.given, 'family', profile.family) AS (block, text)"
        return df.selectExpr(stack_expr, f"{is_contact} AS of_contact").filter(
            "length(text) > 1"
        )

    name_parts = union_all(
        unpivot_names(parses, False), unpivot_names(contacts, True)
    ).groupBy("block", "text")
    name_parts = materialize(name_parts.agg(bool_or("of_contact").alias("of_contact")))
    typo_pairs = find_single_edit_pairs(name_parts, swaps=True)
    typo_pairs = typo_pairs.selectExpr(
        "block", "stack(2, text_a, text_b, text_b, text_a) AS (name, text)"
    )
    typo_pairs = typo_pairs.join(
        name_parts.filter("of_contact"), ["block", "text"], "semi"
    )
    typos = materialize(
        typo_pairs.groupBy("block", "name").agg(collect_list("text").alias("typos"))
    )

    variants = materialize(
        _prospect_name_variants(parses).select("spelling.*").distinct()
    )
    hot_keys = {field: find_hot_keys(variants, [field]) for field in NAME_FIELDS}
    for field in NAME_FIELDS:
        field_typos = typos.filter(col("block") == field).selectExpr(
            f"name AS {field}", f"typos AS {field}_typos"
        )
        variants = salted_join(variants, field_typos, [field], "left", hot_keys[field])
    variants, levels = (
        variants.withColumn(
            "written", _null_safe_hash(F.struct(*NAME_FIELDS), NAME_FIELDS)
        ),
        [],
    )
    for field in NAME_FIELDS:
        name = col(field)
        position = col(f"{field}_place")
        # A single letter matches any name with that initial.
        initial = when(length(name) == 1, _to_initial(name)).otherwise(
            name.substr(1, 1)
        )
        options = when(
            name.isNotNull(),
            concat(array(name, initial), coalesce(f"{field}_typos", array())),
        )
        passthrough_cols = variants.drop(field, f"{field}_typos").columns
        variants = variants.select(
            *passthrough_cols, posexplode_outer(options).alias(f"{field}_place", field)
        )
        level = when(position == 0, _encode_agreement_level(field, "equal")).when(
            position == 1, _encode_agreement_level(field, "initial")
        )
        levels.append(
            level.when(position > 1, _encode_agreement_level(field, "typo")).otherwise(
                _encode_agreement_level(field, None)
            )
        )
    variants = variants.withColumns(
        {
            "names": _null_safe_hash(F.struct(*NAME_FIELDS), NAME_FIELDS),
            "kinds": sum(levels),
        }
    )
    variant_matches, _ = split_by_bloom_filter(
        variants.select("written", "names", "kinds"), known, "names"
    )
    return variant_matches


def _explode_name_variants(df: DataFrame, given: Column, family: Column) -> DataFrame:
    """Return one row per name combination (``spelling``), including null parts, with its hash in ``names``."""
    variants = _explode_combinations(df, "spelling", {"given": given, "family": family})
    return variants.withColumn("names", _null_safe_hash(col("spelling"), NAME_FIELDS))


def _with_detail_blocking_keys(
    variants: DataFrame, ambiguous_identifiers: DataFrame, allow_partial_name: Column
) -> DataFrame:
    """Return one row per name variant and hashed combination of ``details`` sufficient to qualify a candidate.

    A block is needed only if its identifier is ambiguous. Any other block holds a single contact, which
    ``_explode_identifiers`` already finds. The hash also encodes which name parts are omitted, which does not depend on
    how the remaining parts are spelled.
    """
    combinations = _explode_combinations(
        variants,
        "details",
        {field: array(col("profile")[field]) for field in DETAIL_FIELDS},
    )
    has_identifier = expr("coalesce(details.email, details.phone) IS NOT NULL")
    has_postal_code_and_name = expr(
        "details.area IS NOT NULL AND coalesce(spelling.given, spelling.family) IS NOT NULL"
    )
    has_required_name_parts = (
        expr("spelling.given IS NOT NULL AND spelling.family IS NOT NULL")
        | allow_partial_name
    )
    details_hash = xxhash64(
        _null_safe_hash(col("details"), DETAIL_FIELDS),
        _missing_field_mask(col("spelling"), NAME_FIELDS),
    )
    identifier_hash = xxhash64(coalesce("details.email", "details.phone"))
    combinations = combinations.filter(
        has_identifier | (has_postal_code_and_name & has_required_name_parts)
    ).withColumn("handle", identifier_hash)
    required_blocks, _ = split_by_bloom_filter(
        combinations, ambiguous_identifiers, "handle"
    )
    return required_blocks.withColumn("details", details_hash).drop(
        "spelling", "handle"
    )


def _explode_combinations(
    df: DataFrame, name: str, values_by_field: dict[str, Column]
) -> DataFrame:
    """Explode the Cartesian product of the arrays, each extended with null, into the struct column ``name``."""
    exploded = df
    for field, values in values_by_field.items():
        exploded = exploded.withColumn(
            f"_{field}", explode(array_distinct(concat(values, array(lit(None)))))
        )
    return exploded.select(
        *df.columns,
        F.struct(*(col(f"_{field}").alias(field) for field in values_by_field)).alias(
            name
        ),
    )


def _null_safe_hash(struct: Column, fields: tuple[str, ...]) -> Column:
    """Hash the fields with nulls as empty strings, since Spark's hash skips nulls and would lose their position."""
    return xxhash64(*(coalesce(struct[field], lit("")) for field in fields))


def _to_initial(name: Column) -> Column:
    return concat(name.substr(1, 1), lit("."))


def _missing_field_mask(struct: Column, fields: tuple[str, ...]) -> Column:
    """Return a mask of the agreement bits for those ``fields`` that are null."""
    return sum(
        struct[field].isNull().cast("int") * (LEVEL_MASK << FIELD_BIT_OFFSETS[field])
        for field in fields
    )


def _with_missing_field_mask(contacts: DataFrame) -> DataFrame:
    return contacts.withColumn(
        "gaps", _missing_field_mask(col("profile"), COMPARED_FIELDS)
    )


def _clear_missing_field_bits(agreement: Column) -> Column:
    return agreement.bitwiseAND(bitwise_not("gaps"))


def _encode_agreement_level(field: str, kind: str | None) -> int:
    """Encode an agreement level at the field's bit offset."""
    return AGREEMENT_LEVELS.index(kind) << FIELD_BIT_OFFSETS[field]


def _compare_field(field: str, left: Column, right: Column) -> Column:
    level = when(left == right, _encode_agreement_level(field, "equal"))
    if field in NAME_FIELDS:
        level = level.when(
            (left == right.substr(1, 1)) | (right == left.substr(1, 1)),
            _encode_agreement_level(field, "initial"),
        )
        level = level.when(
            (least(length(left), length(right)) > 1) & is_one_edit_apart(left, right),
            _encode_agreement_level(field, "typo"),
        )
    return level.when(
        left != right, _encode_agreement_level(field, "different")
    ).otherwise(_encode_agreement_level(field, None))
