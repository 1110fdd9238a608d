"""Genre rankings by growth in title count and by rating per decade."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count_if,
    desc,
    desc_nulls_last,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from reelbook import defaults
from reelbook.functions.ratings import weighted_rating_from_points, rating_points
from reelbook.functions.years import Period, in_any_period
from reelbook.operators.ranking import top_k, top_k_per_group
from reelbook.plans.titles import (
    explode_genres,
    filter_by_type,
    rated_titles,
    aggregate_by_genre,
)
from reelbook.sources.catalogue import Catalogue


def compute_growth_by_genre(
    titles: DataFrame,
    types: Sequence[str] = defaults.FEATURE_TYPES,
    earlier: Period = defaults.EARLIER_PERIOD,
    later: Period = defaults.LATER_PERIOD,
) -> DataFrame:
    """Count titles per genre in two periods and take the difference. Supports streaming input."""
    filtered_titles = filter_by_type(titles, types).filter(
        in_any_period("start_year", [earlier, later])
    )
    count_exprs = {
        "earlier_titles": count_if(earlier.holds("start_year")),
        "later_titles": count_if(later.holds("start_year")),
    }
    if titles.isStreaming:
        # A stream without a watermark allows only one aggregation.
        agg_exprs = [expr.alias(name) for name, expr in count_exprs.items()]
        totals = explode_genres(filtered_titles).groupBy("genre").agg(*agg_exprs)
    else:
        totals = aggregate_by_genre(filtered_titles, [], **count_exprs)
    return totals.withColumn("growth", col("later_titles") - col("earlier_titles"))


def growth_order() -> list[Column]:
    """Return the sort order for the growth ranking: growth descending, then genre."""
    return [desc("growth"), asc("genre")]


def genre_growth(
    catalogue: Catalogue,
    types: Sequence[str] = defaults.FEATURE_TYPES,
    earlier: Period = defaults.EARLIER_PERIOD,
    later: Period = defaults.LATER_PERIOD,
    places: int = defaults.GROWTH_TOP_N,
) -> DataFrame:
    """Return the top genres by title count growth between two periods, including unrated titles."""
    growth = compute_growth_by_genre(catalogue.titles, types, earlier, later)
    return top_k(growth.select("genre", "growth"), growth_order(), places)


def genre_decade_totals(
    titles: DataFrame,
    ratings: DataFrame,
    years: Period = defaults.PLAUSIBLE_YEARS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``title_count``, ``total_votes`` and ``rating_points`` by decade and genre.

    The totals are exact and additive. If ``ratings`` has a ``sign`` column, rows with -1 are
    retractions and the result is a delta to add to previous totals.
    ``within`` lists additional grouping columns.
    """
    sign = col("sign") if "sign" in ratings.columns else lit(1)
    signed_points = when(sign > 0, rating_points()).otherwise(-rating_points())
    return aggregate_by_genre(
        rated_titles(titles.filter(isnotnull("genres")), ratings, years),
        [*within, "decade"],
        title_count=F.sum(sign),
        total_votes=F.sum(sign.cast("long") * col("num_votes")),
        rating_points=F.sum(signed_points),
    )


def with_weighted_avg(totals: DataFrame) -> DataFrame:
    """Add the vote-weighted rating to the output of ``genre_decade_totals``."""
    weighted_avg = weighted_rating_from_points(col("rating_points"), col("total_votes"))
    return totals.withColumn("weighted_avg", weighted_avg)


def rank_decade_totals(
    totals: DataFrame,
    min_titles: int = defaults.MIN_GENRE_TITLES,
    places: int = defaults.GENRES_PER_DECADE,
    keep_ties: bool = False,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return each decade's top genres from ``genre_decade_totals``. Unvoted genres rank last."""
    rated = with_weighted_avg(totals.filter(col("title_count") >= min_titles))
    order = [desc_nulls_last("weighted_avg")]
    if not keep_ties:
        order.append(asc("genre"))
    ranked = top_k_per_group(rated, [*within, "decade"], order, places, keep_ties)
    return ranked.select(
        *within, "decade", "place", "genre", "title_count", "weighted_avg"
    )


def top_genres_by_decade(
    catalogue: Catalogue,
    years: Period = defaults.PLAUSIBLE_YEARS,
    min_titles: int = defaults.MIN_GENRE_TITLES,
    places: int = defaults.GENRES_PER_DECADE,
    keep_ties: bool = False,
) -> DataFrame:
    """Return each decade's top genres by vote-weighted rating, sorted by decade and rank.

    Ties are broken by genre name unless ``keep_ties`` is set, in which case they share a rank.
    """
    totals = genre_decade_totals(catalogue.titles, catalogue.ratings, years)
    ranked = rank_decade_totals(totals, min_titles, places, keep_ties)
    return ranked.drop("title_count").orderBy("decade", "place", "genre")


def top_genres_by_decade_nested(
    catalogue: Catalogue,
    years: Period = defaults.PLAUSIBLE_YEARS,
    min_titles: int = defaults.MIN_GENRE_TITLES,
    places: int = defaults.GENRES_PER_DECADE,
) -> DataFrame:
    """Return one row per decade with an array of its top genres, including ties."""
    totals = genre_decade_totals(catalogue.titles, catalogue.ratings, years)
    ranked = rank_decade_totals(totals, min_titles, places, keep_ties=True)
    sorted_genres = sort_array(collect_list(struct("place", "genre", "weighted_avg")))
    top_genres = transform(sorted_genres, lambda entry: entry.dropFields("place"))
    return (
        ranked.groupBy("decade").agg(top_genres.alias("top_genres")).orderBy("decade")
    )
