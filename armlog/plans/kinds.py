"""Row kinds, marker values and common key columns of the value log.

No column identifies a row as an assignment, a reward or a context. The kind is derived from the
row's variable within its experiment:

* **Assignments** are the rows of the lowest-id variable named ``version``; the text is the arm.
* **Rewards** are all rows of the experiment's reward variable: the non-assignment variable with
  the most rows that have both a policy and an arm (ties: lowest id). There may be none.
* **Reserved** rows have a variable with a reserved name and hold platform metadata.
* **Contexts** are the rows of the remaining variables that have no arm.

Rows without an experiment or a variable are unclassified.
"""

from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql.functions import col

from armlog.functions.values import is_in_numbers, is_true, present

# Names and markers exactly as the platform logs them, including misspellings.
RESERVED_NAMES = ("UR_or_TSCONTEXTUAL", "coef_draw", "precesion_draw", "version", "")
ASSIGNMENT_NAME = "version"
BRANCH_NAME = "UR_or_TSCONTEXTUAL"
COEFFICIENTS_NAME = "coef_draw"
IMPUTED_TEXT = "Init Context"
UNIFORM_POLICY = "uniform_random"
COMMON_CONTEXTS = ("is_mobile", "motivation", "prior_score")
# The platform's usual assignment variable id; never treated as a reward, regardless of its name.
EXCLUDED_REWARD_ID = 3

LEARNER_KEYS = ["learner_id", "experiment_id"]
VARIABLE_KEYS = ["experiment_id", "variable_id"]
ARM_KEYS = ["experiment_id", "arm"]


class RowKind(IntEnum):
    """The kind of a log row. This order breaks timestamp ties, which makes matches strict."""

    RESERVED = 0
    REWARD = 1
    ASSIGNMENT = 2
    CONTEXT = 3

    @property
    def rows(self) -> Column:
        """A predicate that matches rows of this ``kind``."""
        return is_in_numbers("kind", [self])


def is_imputed() -> Column:
    """Return whether a context row holds the platform's default rather than a measurement."""
    return col("text").eqNullSafe(IMPUTED_TEXT)


def has_policy_and_arm() -> Column:
    """Return whether a row has both a policy and an arm."""
    return present("policy_id", "version_id")


def is_reserved() -> Column:
    """Return whether a variable's ``name`` is reserved for platform metadata."""
    return is_true(col("name").isin(*RESERVED_NAMES))
