"""Default ranking parameters: title types, year ranges and thresholds."""

from decimal import Decimal

from reelbook.functions.ratings import AcclaimThresholds
from reelbook.functions.years import Period

# Genre growth compares movies and series across two periods and reports the top five genres.
FEATURE_TYPES = ("movie", "tvSeries")
EARLIER_PERIOD = Period(1990, 2000)
LATER_PERIOD = Period(2010, 2020)
GROWTH_TOP_N = 5

# The decade ranking covers these years and reports the top three genres with 5+ rated titles.
PLAUSIBLE_YEARS = Period(1900, 2029)
MIN_GENRE_TITLES = 5
GENRES_PER_DECADE = 3

# To be ranked, a director needs at least three titles with 10,000+ votes and a rating above 8.5.
ACCLAIM_THRESHOLDS = AcclaimThresholds(min_votes=10_000, rating_above=Decimal("8.5"))
MIN_FILMS = 3

# Contributions are counted over these periods. Crew rankings report the top ten.
CREW_PERIODS = (Period(1995, 2000), Period(2005, 2010), Period(2015, 2020))
CREW_TOP_N = 10
