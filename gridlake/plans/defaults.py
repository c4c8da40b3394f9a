"""Defaults for named queries called with only a data directory. Jobs do not use these."""

from datetime import UTC, datetime

# Default zone for single-zone queries.
HOME_ZONE = "XHUB"

# Batch boundary for appends, and the last refresh time of stored tables.
NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)
LAST_REFRESH = datetime(2025, 1, 2, tzinfo=UTC)

# As-of timestamp for audits, and the cutoff for model training data.
AUDITED_AT = datetime(2024, 12, 31, 12, tzinfo=UTC)
TRAINED_UNTIL = datetime(2024, 12, 30, tzinfo=UTC)
