"""Default reporting periods, used when the caller does not specify dates.

Only the ``run_`` entry points read these values; plans and operators always receive dates as
arguments.
"""

from screentally.functions.days import DayRange
from screentally.rules import PaymentRule

# Cohort campaign periods and the film order snapshots used to evaluate the campaign.
CAMPAIGN_DAYS = DayRange("2019-03-20", "2019-12-18")
PAYMENT_RULE = PaymentRule(snapshot="2019-12-22", paid=CAMPAIGN_DAYS)
EARLIER_FILM_SNAPSHOT = "2019-12-15"
CONVERSION_RERUN_DAYS = DayRange("2019-10-01", "2019-12-18")
DASHBOARD_DAYS = DayRange("2019-04-01", "2019-12-18")
REACH_DAYS = DayRange("2019-03-18", "2020-01-08")
COHORT_DAYS = DayRange("2019-03-20", "2020-01-12")
LATE_COHORT_DAYS = DayRange("2019-12-01", "2019-12-18")

# Daily reports and their source subscription snapshots.
REPORT_DAYS = DayRange("2019-12-12", "2020-01-08")
SUBSCRIPTION_SNAPSHOT = "2020-01-08"
EARLIER_SUBSCRIPTION_SNAPSHOT = "2020-01-01"
RESTATED_DAYS = DayRange("2019-12-26", "2020-01-08")
SUBSCRIPTION_DAYS = DayRange("2019-01-01", "2020-01-08")

# Viewing activity.
ENGAGEMENT_DAYS = DayRange("2019-11-01", "2020-01-08")
UPLOAD_DAYS = DayRange("2019-11-01", "2020-01-12")
PERIOD_DAYS = DayRange("2019-10-18", "2020-01-08")
FIRST_PAYMENT_DAYS = DayRange("2019-11-15", "2019-12-29")
ARCHIVE_DAYS = DayRange("2019-11-01", "2020-01-14")
ARCHIVE_READ_DAYS = DayRange("2019-11-15", "2020-01-15")

# App store.
STORE_DAY = "2020-01-01"
LATEST_DAY = "2020-01-12"

# Accounts that have not been active since this date are dormant.
ERASURE_CUTOFF = "2019-07-12"

# Training data cutoff (inclusive) for each model.
PROPENSITY_CUTOFF = "2019-11-18"
LAPSE_CUTOFF = "2019-11-29"
SPEND_CUTOFF = "2019-10-10"
FORECAST_CUTOFF = "2020-01-05"

# Cohort uplift analysis: baseline period, enrollment period and payment outcome.
UPLIFT_BASELINE_DAYS = DayRange("2019-11-01", "2019-11-21")
UPLIFT_JOINING_DAYS = DayRange("2019-11-22", "2019-12-13")
UPLIFT_PAYMENT_RULE = PaymentRule(
    snapshot="2020-01-12", paid=DayRange("2019-01-01", "2020-01-12")
)
