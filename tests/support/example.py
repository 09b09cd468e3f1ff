"""A hand-written example log in which each row exercises one matching rule."""

from tests.support.tables import LogRow, at, enumerate_rows

PURCHASE = 1
VIEWS = 2
VERSION = 3
CLICKS = 4
DRAW = 5

TABLES = {
    "variables": enumerate_rows(
        ["purchase", "views", "version", "clicks", "coef_draw", "views"]
    ),
    "experiments": enumerate_rows(["main", "unanswered", "two views", "main"]),
    "policies": enumerate_rows(
        ["uniform_random", "weighted_random", "contextual_sampling"]
    ),
    "experiment_list": enumerate_rows(
        ["main", "unanswered", "two views", "../missing", "main"]
    ),
    "value_log": [
        # Two assignments share a reward and match a context value recorded after both.
        LogRow(101, VIEWS, 10, 1, None, None, 0.5, "Init Context", at(0)),
        LogRow(102, VERSION, 10, 1, 1, 1, None, "A", at(1)),
        LogRow(103, VERSION, 10, 1, 2, 1, None, "B", at(2)),
        LogRow(104, VIEWS, 10, 1, None, None, 0.9, None, at(2.5)),
        LogRow(105, PURCHASE, 10, 1, 2, 1, 1.0, None, at(3)),
        # Ignored: context at the cutoff, second reward, arm-specific value, reserved variable.
        LogRow(106, VIEWS, 10, 1, None, None, 7.0, None, at(3)),
        LogRow(107, PURCHASE, 10, 1, 2, 1, 0.0, None, at(4)),
        LogRow(108, CLICKS, 10, 1, 2, 1, 8.0, None, at(0.1)),
        LogRow(109, DRAW, 10, 1, None, None, 9.0, None, at(0.2)),
        # Rows with the same timestamp as the assignment do not match.
        LogRow(110, VERSION, 11, 1, 1, 2, None, "A", at(1)),
        LogRow(111, PURCHASE, 11, 1, None, None, 1.0, None, at(1)),
        LogRow(112, CLICKS, 11, 1, None, None, 2.0, None, at(1)),
        # With no reward, the cutoff is the assignment time. The policy id is not in the catalog.
        LogRow(113, VERSION, 12, 1, 2, 9, None, "B", at(5)),
        LogRow(114, CLICKS, 12, 1, None, None, 3.0, None, at(4)),
        LogRow(115, CLICKS, 12, 1, None, None, 4.0, None, at(4.5)),
        LogRow(116, CLICKS, 12, 1, None, None, 5.0, None, at(5.5)),
        # Null learner ids do not match each other.
        LogRow(117, VERSION, None, 1, 1, 1, None, "A", at(1)),
        LogRow(118, PURCHASE, None, 1, 1, 1, 1.0, None, at(2)),
        # Rows do not match across experiments.
        LogRow(119, VERSION, 10, 2, 1, 1, None, "A", at(2)),
        # An imputed context.
        LogRow(120, VIEWS, 13, 1, None, None, 0.1, "Init Context", at(0.5)),
        LogRow(121, VERSION, 13, 1, 1, 3, None, "A", at(1)),
        LogRow(122, PURCHASE, 13, 1, 1, 3, 0.5, None, at(4)),
        # Two variables with the same name.
        LogRow(123, 6, 10, 3, None, None, 1.0, None, at(0)),
        LogRow(124, VIEWS, 10, 3, None, None, 2.0, None, at(1)),
        LogRow(125, VERSION, 10, 3, 1, 1, None, "A", at(2)),
        LogRow(126, PURCHASE, 10, 3, 1, 1, 1.0, None, at(3)),
    ],
}
