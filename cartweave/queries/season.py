"""Reporting dates and experiment definition for the winter 2016/17 season."""

from datetime import datetime, timedelta

from cartweave.settings import Experiment

# End of the season, used as the logical run date for its jobs.
AS_OF = datetime(2017, 1, 15)
LAST_WEEK_START = AS_OF - timedelta(weeks=1)
# Models are trained on data before this cutoff and evaluated on the rest.
HOLDOUT_START = datetime(2017, 1, 1)

EXPERIMENT = Experiment(
    brand="zelquora",
    requests_from=datetime(2016, 11, 24),
    requests_until=datetime(2017, 1, 1),
    orders_from=datetime(2016, 12, 1),
    orders_until=datetime(2017, 1, 1),
)
