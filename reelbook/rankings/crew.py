"""Rankings of the highest-rated and most prolific directors and writers.

People are keyed by id, so those who share a name are ranked separately. Ids without a name are
dropped before ranking and do not occupy a rank.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    isnotnull,
    lit,
    struct,
)

from reelbook import defaults
from reelbook.functions.lists import distinct_items, split_list
from reelbook.functions.ratings import (
    AcclaimThresholds,
    mean_rating_from_tenths,
    mean_rating,
    rating_tenths,
)
from reelbook.functions.years import Period, in_any_period, period_start
from reelbook.operators.ordering import with_row_number
from reelbook.operators.ranking import top_k, top_k_per_group
from reelbook.operators.sizing import can_broadcast, join_filtered_subset
from reelbook.operators.skew import join_group_aggregates
from reelbook.plans.credits import (
    ROLE_COLUMNS,
    ROLES,
    join_person_names,
    explode_by_person,
    explode_by_role_and_person,
    get_dated_credits,
    filter_named_people,
)
from reelbook.plans.titles import explode_genres
from reelbook.sources.catalogue import Catalogue
from reelbook.storage.scratch import materialize, save

# Number of top-scoring candidates per requested rank to include in the initial name lookup.
_CANDIDATES_PER_RANK = 100


def ranking_order(score_col: str) -> list[Column]:
    """Return the sort order for all person rankings: score descending, then name and id."""
    return [desc(score_col), asc("primary_name"), asc("nconst")]


def get_top_named_people(
    scores: DataFrame, people: DataFrame, score_col: str, places: int
) -> DataFrame:
    """Return the top ``places`` people in ``scores`` who have a name, in rank order.

    Joining every score to its name would shuffle the whole people table for a few output rows, so
    the top-scoring candidates are broadcast instead. Falls back to joining all scores only if too
    few named candidates strictly outscore everyone outside the candidate set.
    """
    if not can_broadcast(filter_named_people(people)):
        max_candidates = places * _CANDIDATES_PER_RANK
        candidates = save(
            scores.orderBy(desc(score_col)).limit(max_candidates),
            lowest=F.min(score_col),
        )
        with_names = save(
            join_person_names(broadcast(candidates.rows), people),
            clear_winners=count_if(col(score_col) > candidates.measures["lowest"]),
        )
        if (
            candidates.count < max_candidates
            or with_names.measures["clear_winners"] >= places
        ):
            return top_k(with_names.rows, ranking_order(score_col), places)
    return top_k(join_person_names(scores, people), ranking_order(score_col), places)


def aggregate_acclaimed_films(
    crew: DataFrame,
    ratings: DataFrame,
    role: str = "director",
    acclaim: AcclaimThresholds = defaults.ACCLAIM_THRESHOLDS,
    count_repeats: bool = True,
) -> DataFrame:
    """Compute each person's ``film_count`` and total ``rating_tenths`` over their acclaimed titles.

    An id listed twice on a title counts twice unless ``count_repeats`` is false. If ``ratings`` has
    a ``sign`` column, rows with -1 are retractions and the result is a delta to previous totals.
    """
    sign = col("sign") if "sign" in ratings.columns else lit(1)
    parse_ids = split_list if count_repeats else distinct_items
    credited = crew.filter(isnotnull(ROLE_COLUMNS[role]))
    return (
        join_filtered_subset(credited, ratings.filter(acclaim.reached()), "tconst")
        .withColumn("nconst", explode(parse_ids(ROLE_COLUMNS[role])))
        .groupBy("nconst")
        .agg(
            F.sum(sign).alias("film_count"),
            F.sum(sign * rating_tenths()).alias("rating_tenths"),
        )
    )


def compute_mean_film_ratings(
    totals: DataFrame, min_films: int = defaults.MIN_FILMS
) -> DataFrame:
    """Filter ``aggregate_acclaimed_films`` output by ``min_films`` and compute ``avg_rating``."""
    avg_rating = mean_rating_from_tenths(col("rating_tenths"), col("film_count"))
    eligible = totals.filter(col("film_count") >= min_films)
    return eligible.withColumn("avg_rating", avg_rating).drop("rating_tenths")


def top_directors(
    catalogue: Catalogue,
    acclaim: AcclaimThresholds = defaults.ACCLAIM_THRESHOLDS,
    min_films: int = defaults.MIN_FILMS,
    places: int = defaults.CREW_TOP_N,
    role: str = "director",
    count_repeats: bool = True,
) -> DataFrame:
    """Return the top directors, or writers, by mean rating of their acclaimed titles."""
    totals = aggregate_acclaimed_films(
        catalogue.crew, catalogue.ratings, role, acclaim, count_repeats
    )
    with_names = join_filtered_subset(
        filter_named_people(catalogue.people),
        compute_mean_film_ratings(totals, min_films),
        "nconst",
    )
    return top_k(with_names, ranking_order("avg_rating"), places)


def top_crew_by_genre(
    catalogue: Catalogue,
    acclaim: AcclaimThresholds = defaults.ACCLAIM_THRESHOLDS,
    min_films: int = defaults.MIN_FILMS,
    places: int = defaults.CREW_TOP_N,
) -> DataFrame:
    """Return the top directors and top writers per genre by mean rating of acclaimed titles."""
    acclaimed = catalogue.ratings.filter(acclaim.reached())
    titles = join_filtered_subset(
        catalogue.titles.select("tconst", "genres"), acclaimed, "tconst"
    )
    eligible = (
        explode_by_role_and_person(
            explode_genres(join_filtered_subset(catalogue.crew, titles, "tconst"))
        )
        .groupBy("genre", "crew_role", "nconst")
        .agg(count("*").alias("film_count"), mean_rating().alias("avg_rating"))
        .filter(col("film_count") >= min_films)
    )
    with_names = join_filtered_subset(
        filter_named_people(catalogue.people), eligible, "nconst"
    )
    ranked = top_k_per_group(
        with_names, ["genre", "crew_role"], ranking_order("avg_rating"), places
    )
    return ranked.select(
        "genre",
        "crew_role",
        "place",
        "nconst",
        "primary_name",
        "film_count",
        "avg_rating",
    )


def count_contributions(
    catalogue: Catalogue,
    periods: Sequence[Period] = defaults.CREW_PERIODS,
    roles: Sequence[str] = ROLES,
) -> DataFrame:
    """Count each id's credited titles in ``periods``. Multiple roles on a title count once."""
    titles = catalogue.titles.filter(in_any_period("start_year", periods))
    crew = catalogue.crew.dropna(
        how="all", subset=[ROLE_COLUMNS[role] for role in roles]
    )
    credits = explode_by_person(crew.join(titles, "tconst", "left_semi"), roles)
    return credits.groupBy("nconst").agg(count("*").alias("contributions"))


def prolific_crew(
    catalogue: Catalogue,
    periods: Sequence[Period] = defaults.CREW_PERIODS,
    roles: Sequence[str] = ROLES,
    places: int = defaults.CREW_TOP_N,
) -> DataFrame:
    """Return the people who directed or wrote the most titles across all ``periods`` combined."""
    counts = count_contributions(catalogue, periods, roles)
    return get_top_named_people(counts, catalogue.people, "contributions", places)


def crew_leaderboard(
    catalogue: Catalogue, periods: Sequence[Period] = defaults.CREW_PERIODS
) -> DataFrame:
    """Rank everyone by contributions. ``place`` is unique; ties get the same ``shared_place``."""
    with_names = materialize(
        join_person_names(count_contributions(catalogue, periods), catalogue.people)
    )
    ranked = with_row_number(with_names, ranking_order("contributions"), "place")
    return (
        join_group_aggregates(
            ranked, ["contributions"], F.min("place").alias("shared_place")
        )
        .select("place", "shared_place", "nconst", "primary_name", "contributions")
        .orderBy("place")
    )


def prolific_crew_by_period(
    catalogue: Catalogue,
    periods: Sequence[Period] = defaults.CREW_PERIODS,
    places: int = defaults.CREW_TOP_N,
) -> DataFrame:
    """Return the most prolific people per period, with their rank in the previous period."""
    counts = (
        get_dated_credits(catalogue, periods)
        .groupBy("nconst", period_start("start_year", periods).alias("period_start"))
        .agg(count("*").alias("contributions"))
    )
    scores = materialize(join_person_names(counts, catalogue.people))
    order = ranking_order("contributions")
    leaders = materialize(top_k_per_group(scores, ["period_start"], order, places))
    previous_ranks = _compute_previous_ranks(
        scores, leaders, sorted(period.first for period in periods)
    )
    return leaders.join(previous_ranks, ["period_start", "nconst"], "left").select(
        "period_start",
        "place",
        "nconst",
        "primary_name",
        "contributions",
        "previous_place",
    )


def _compute_previous_ranks(
    scores: DataFrame, leaders: DataFrame, period_starts: list[int]
) -> DataFrame:
    """Compute each leader's previous-period rank by counting the rows that sort at or above them.

    This avoids a full ranking. Both broadcast tables hold at most one row per leader.
    """
    starts_array = lit(period_starts)
    next_start = get(
        starts_array, array_position(starts_array, col("period_start")).cast("int")
    )
    sort_key = struct(
        (-col("contributions")).alias("deficit"), "primary_name", "nconst"
    )
    previous_scores = scores.select(
        next_start.alias("period_start"), "nconst", sort_key.alias("stood")
    )
    previous_leader_scores = previous_scores.join(
        broadcast(leaders), ["period_start", "nconst"], "left_semi"
    )
    return (
        previous_scores.drop("nconst")
        .join(
            broadcast(
                previous_leader_scores.withColumnRenamed("stood", "leader_stood")
            ),
            "period_start",
        )
        .filter(col("stood") <= col("leader_stood"))
        .groupBy("period_start", "nconst")
        .agg(count("*").alias("previous_place"))
    )
