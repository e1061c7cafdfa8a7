"""Default report parameters used by the scheduled jobs."""

import datetime as dt

# The report instant of the scheduled reports (UTC) and their default ranges.
REPORT_AS_OF = dt.datetime(2026, 4, 14, 12, 0, 0)
REPORT_FROM = dt.date(2025, 1, 1)
REPORT_TO = dt.date(2025, 12, 31)
EXPIRY_DAYS = 60
MEMBERSHIP_FEE = "100.00"
AUDIT_PAGE, AUDIT_LIMIT = 2, 50
# Load time used to fill defaulted timestamps.
LOAD_TIME = dt.datetime(2026, 6, 30, 23, 59, 59)
# The club site that e-mailed links lead to.
SITE_URL = "http://localhost:3000"
