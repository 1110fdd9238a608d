"""Entity resolution for people: merge duplicate ids without merging people who only share a name.

Two ids resolve to the same person if

* their names match, ignoring case, spacing, punctuation and at most one typo,
* they share evidence that is unlikely to be coincidental: a credited or known-for title, a
  collaborator, or an identical record of birth year, death year and known-for titles,
* they share enough such facts, with shorter name matches requiring more,
* their birth, death and debut years are consistent, and
* they are not credited on the same title.

Blocking avoids pairwise comparison. Ids are grouped into blocks by spelling variant and evidence,
and overlapping blocks are merged using connected components.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reelbook.functions.lists import distinct_items
from reelbook.functions.names import normalize_name
from reelbook.network.crews import memberships, team_size, teams
from reelbook.operators.combine import union_all
from reelbook.operators.components import connected_components
from reelbook.operators.sizing import join_filtered_subset
from reelbook.operators.skew import (
    HotKeys,
    hot_key_rows,
    join_group_aggregates,
    salted_many_to_many_join,
    estimate_num_partitions,
    salted_join,
)
from reelbook.operators.spellings import (
    variant_blocking_key,
    explode_candidate_blocking_keys,
    with_shared_variants,
)
from reelbook.plans.credits import explode_by_person
from reelbook.plans.titles import filter_by_start_year
from reelbook.sources.catalogue import Catalogue
from reelbook.storage.scratch import MaterializedTable, materialize, save

_LIFE_YEAR_COLUMNS = ["birth_year", "death_year", "debut_year"]

# Conservative estimate of the probability that two unrelated names match at a given byte.
_MATCH_PROBABILITY_PER_BYTE = 1 / 3

# Deliberately high estimate, used only to choose the partition count for evidence matching.
_EVIDENCE_ROWS_PER_ID = 20


def resolve_duplicate_people(
    catalogue: Catalogue, max_false_match_rate: float = 0.02
) -> DataFrame:
    """Map each ``nconst`` to its canonical ``person_id``, with title counts for both.

    The canonical id and name come from the person's most credited record. ``max_false_match_rate``
    is the maximum expected fraction of coincidental matches in a block.
    """
    credits = materialize(_get_credits_with_year(catalogue))
    career_stats = credits.groupBy("nconst").agg(
        count("*").alias("titles"), F.min("start_year").alias("debut_year")
    )
    person_records = catalogue.people.drop("primary_profession")
    people = save(
        person_records.join(career_stats, "nconst", "left").fillna({"titles": 0})
    )

    block_edges = _build_block_edges(
        people, credits, catalogue.crew, max_false_match_rate
    )
    components = connected_components(block_edges)
    linked = materialize(
        join_filtered_subset(
            people.rows, components.withColumnRenamed("node", "nconst"), "nconst"
        )
    )
    # Recheck per component: an id with null years can transitively link ids with conflicting years.
    checked = join_group_aggregates(
        linked, ["component"], _life_years_consistent().alias("lives_agree")
    )
    clustered = materialize(
        checked.withColumn("person", _split_by_life_years("component"))
    )
    merged = _exclude_co_credited_ids(clustered, credits)

    canonical_record = F.min(struct(-col("titles"), "nconst", "primary_name")).alias(
        "kept"
    )
    totals = [count("*").alias("ids"), F.sum("titles").alias("all_titles")]
    id_mapping = join_group_aggregates(
        merged, ["person"], canonical_record, *totals
    ).select("nconst", "kept", "ids", "all_titles")
    return join_filtered_subset(people.rows, id_mapping, "nconst", "left").select(
        "nconst",
        coalesce("kept.nconst", "nconst").alias("person_id"),
        coalesce("kept.primary_name", "primary_name").alias("person_name"),
        coalesce("ids", lit(1)).alias("merged_ids"),
        "titles",
        coalesce("all_titles", "titles").alias("person_titles"),
    )


def _get_credits_with_year(catalogue: Catalogue) -> DataFrame:
    """Return all credits with the title's start year, which is null if implausible."""
    title_years = filter_by_start_year(catalogue.titles).select("tconst", "start_year")
    return explode_by_person(catalogue.crew.join(title_years, "tconst", "left"))


def _collect_blocking_keys(candidates: DataFrame) -> DataFrame:
    """Collect the blocking keys of each id's spelling variants into a sorted ``marks`` array."""
    return candidates.groupBy("nconst").agg(
        sort_array(collect_list("mark")).alias("marks")
    )


def _find_direct_evidence(
    people: DataFrame, credits: DataFrame, candidates: DataFrame, num_partitions: int
) -> DataFrame:
    """Find titles and records shared by ids with the same blocking key (``mark``).

    Each row has the evidence hash (``clue``), the number of facts it represents (``facts``) and the
    number of ids that share it regardless of name (``holders``).
    """
    known_for = distinct_items("known_for_titles")
    record = struct("birth_year", "death_year", sort_array(known_for)).cast("string")
    # A record's titles already count as separate evidence, so only its years add facts.
    year_count = size(array_compact(array("birth_year", "death_year")))
    sources = [
        (credits, "title", "tconst", lit(1)),
        (people.withColumn("tconst", explode(known_for)), "title", "tconst", lit(1)),
        (people.filter(year_count + size(known_for) > 0), "record", record, year_count),
    ]
    evidence = union_all(
        df.select(
            "nconst",
            xxhash64(lit(kind), value).alias("clue"),
            fact_count.alias("facts"),
        )
        for df, kind, value, fact_count in sources
    )
    hot_keys = HotKeys(people, ["nconst"], weight="titles")
    evidence, blocking_keys, join_keys = hot_keys.split(
        evidence, _collect_blocking_keys(candidates), ["nconst"]
    )
    # Null out non-candidate ids, since those rows are only needed for counting.
    candidate_id = when(isnotnull("marks"), col("nconst")).alias("nconst")
    evidence = materialize(
        evidence.repartition(num_partitions, *join_keys)
        .distinct()
        .join(blocking_keys, join_keys, "left")
        .select(candidate_id, "clue", "facts", "marks")
    )
    shared_evidence = materialize(
        evidence.groupBy("clue").agg(count("*").alias("holders")).filter("holders > 1")
    )
    hot_evidence = shared_evidence.filter(
        col("holders") > hot_key_rows(people.sparkSession)
    )
    candidate_evidence = evidence.filter(isnotnull("marks")).join(
        broadcast(hot_evidence), "clue", "left"
    )
    matches = explode_candidate_blocking_keys(
        candidate_evidence, "clue", isnotnull("holders"), num_partitions
    )
    return salted_join(materialize(matches.drop("holders")), shared_evidence, ["clue"])


def _find_collaborator_evidence(
    crew: DataFrame, candidates: DataFrame, num_partitions: int
) -> DataFrame:
    """Find collaborators that ids with the same spelling variant may have in common.

    Returns the same columns as ``_find_direct_evidence``. Ids are joined to collaborators through
    crew membership. Collaborators with identical memberships form one piece of evidence, and those
    in only one crew are skipped, which avoids a quadratic self-join on large crews.
    """
    crew_memberships = memberships(crew)
    person_teams = teams(crew_memberships)
    credited = candidates.join(
        person_teams, candidates["nconst"] == person_teams["node"], "left_semi"
    )
    name_matches = _filter_repeated_keys(
        materialize(credited["nconst", "spelling", "mark"]), ["spelling"], "ids"
    )
    collaborator_count = col("seats") - col("crews") * team_size("team")
    node_attributes = materialize(
        person_teams.join(
            crew_memberships.groupBy("node").agg(F.sum("size").alias("seats")), "node"
        )
        .join(
            _collect_blocking_keys(name_matches).withColumnRenamed("nconst", "node"),
            "node",
            "left",
        )
        .select(
            "node",
            "team",
            "marks",
            when(col("crews") > 1, collaborator_count).alias("holders"),
        )
        .filter("marks IS NOT NULL OR holders IS NOT NULL")
    )
    candidate_id = when(isnotnull("marks"), col("node")).alias("nconst")
    members = materialize(
        HotKeys(person_teams, ["node"], weight="crews")
        .join(
            crew_memberships.filter("size > 1").select("group", "node"), node_attributes
        )
        .select("group", candidate_id, "team", "marks", "holders")
    )
    candidate_members = members.filter(isnotnull("marks")).drop("holders")
    collaborators = members.filter(isnotnull("holders")).select(
        "group", "team", "holders"
    )
    is_singleton = team_size("team") == 1
    collaborator_teams = collaborators.filter(is_singleton).union(
        collaborators.filter(~is_singleton).distinct()
    )
    evidence = (
        salted_many_to_many_join(
            candidate_members,
            collaborator_teams.withColumnRenamed("team", "other"),
            ["group"],
        )
        .filter("team != other")
        .select("nconst", "other", "holders", "marks")
    )
    is_hot_key = col("holders") > hot_key_rows(crew.sparkSession)
    return explode_candidate_blocking_keys(
        evidence, "other", is_hot_key, num_partitions
    ).select(
        "nconst",
        xxhash64(lit("colleagues"), "other").alias("clue"),
        team_size("other").alias("facts"),
        "holders",
        "mark",
    )


def _build_block_edges(
    people: MaterializedTable,
    credits: DataFrame,
    crew: DataFrame,
    max_false_match_rate: float,
) -> DataFrame:
    """Build edges from each id ``a`` to its blocks ``b`` that meet ``max_false_match_rate``."""
    names = people.rows.select(
        "nconst", *_LIFE_YEAR_COLUMNS, normalize_name("primary_name").alias("letters")
    )
    variants = save(with_shared_variants(names, "letters").drop("letters"))
    candidates = variants.rows.withColumn("mark", variant_blocking_key(variants.rows))
    num_partitions = estimate_num_partitions(
        crew.sparkSession, _EVIDENCE_ROWS_PER_ID * max(people.count, variants.count)
    )
    evidence = _find_direct_evidence(
        people.rows, credits, candidates, num_partitions
    ).unionByName(_find_collaborator_evidence(crew, candidates, num_partitions))
    blocks = _filter_repeated_keys(
        materialize(
            salted_join(materialize(evidence), candidates, ["nconst", "mark"]).drop(
                "mark"
            )
        ),
        ["spelling", "clue"],
        "members",
        _life_years_consistent().alias("lives_agree"),
        bool_and("is_whole").alias("same_name"),
        bit_xor(xxhash64("nconst")).alias("member_set"),
    )
    # Unrelated ids with this spelling variant may share the evidence by chance.
    evidence_base_rate = (col("holders") - col("members")) / max(people.count, 1)
    evidence_collision_rate = (
        (col("bearers") - 1) * evidence_base_rate / (col("members") - 1)
    )
    # Unrelated names may also share the variant by chance, especially if it is short.
    fact_count = F.sum("facts").over(
        Window.partitionBy("nconst", "spelling", "member_set")
    )
    name_collision_rate = F.pow(
        _MATCH_PROBABILITY_PER_BYTE, col("spelling_bytes") * fact_count
    )
    false_match_rate = greatest(
        evidence_collision_rate, when(~col("same_name"), name_collision_rate)
    )
    return (
        blocks.withColumn("by_chance", false_match_rate)
        .filter(col("by_chance") <= max_false_match_rate)
        .select(
            col("nconst").alias("a"),
            _split_by_life_years("spelling", "clue").alias("b"),
        )
    )


def _filter_repeated_keys(
    df: DataFrame, keys: list[str], count_col: str, *aggregates: Column
) -> DataFrame:
    """Keep rows whose key occurs more than once, adding the group's row count as ``count_col``."""
    row_count = count("*").alias(count_col)
    return join_group_aggregates(
        df, keys, row_count, *aggregates, having=col(count_col) > 1
    )


def _life_years_consistent() -> Column:
    """Return an aggregate that checks whether a group's non-null years could be one person's."""
    has_conflict = (
        (F.min("birth_year") != F.max("birth_year"))
        | (F.min("death_year") != F.max("death_year"))
        | (F.min("debut_year") < F.max("birth_year"))
    )
    return ~has_conflict.eqNullSafe(True)


def _split_by_life_years(*group_cols: str) -> Column:
    """Build a group key, adding birth and death year to split groups with conflicting years."""
    years = when(~col("lives_agree"), struct("birth_year", "death_year"))
    return struct(*group_cols, years).cast("string")


def _exclude_co_credited_ids(clustered: DataFrame, credits: DataFrame) -> DataFrame:
    """Exclude ids credited on the same title as another id in their ``person`` cluster."""
    cluster_credits = salted_join(
        credits.select("nconst", "tconst"),
        clustered.select("nconst", "person"),
        ["nconst"],
    )
    co_credited = _filter_repeated_keys(
        materialize(cluster_credits), ["person", "tconst"], "ids_on_title"
    )
    return materialize(
        clustered.join(co_credited.select("nconst").distinct(), "nconst", "left_anti")
    )
