"""An unskewed log with many learners and few rows each, for testing work distribution."""

from tests.support.tables import LogRow, at

N_ROWS = 6_000


def generate_uniform_log() -> list[LogRow]:
    """Generate twelve rows per learner, cycling through reward, context and assignment rows."""
    log = [
        LogRow(n, 1 + n % 3, n // 12, 1, value=n % 7, timestamp=at(n))
        for n in range(N_ROWS)
    ]
    return [
        row._replace(version_id=1, policy_id=1) if row.variable_id != 2 else row
        for row in log
    ]
