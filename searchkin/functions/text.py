"""Column expressions for the tab-separated log and profile line formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"

# Reasons a log line cannot yield a user and a query, in the order checked.
NO_TAB = "no_tab"
EMPTY_USER = "empty_user"
EMPTY_QUERY = "empty_query"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_user(line: Column | str) -> Column:
    """Field 0 of a log line: the text before the first tab."""
    return F.get(F.split(_col(line), TAB, 3), 0)


def log_query(line: Column | str) -> Column:
    """Field 1 of a log line, or null when the line has no tab."""
    return F.get(F.split(_col(line), TAB, 3), 1)


def log_line_problem(line: Column | str) -> Column:
    """Why a log line is bad (``no_tab``, ``empty_user``, ``empty_query``).

    Null for a good line. White space alone counts as non-empty; later fields
    are never looked at.
    """
    line = _col(line)
    return (F.when(F.instr(line, TAB) == 0, F.lit(NO_TAB))
            .when(log_user(line) == "", F.lit(EMPTY_USER))
            .when(log_query(line) == "", F.lit(EMPTY_QUERY)))


def is_good_log_line(line: Column | str) -> Column:
    line = _col(line)
    return F.coalesce((F.instr(line, TAB) > 0) & (log_user(line) != "")
                      & (log_query(line) != ""), F.lit(False))


def profile_user(line: Column | str) -> Column:
    """User id of a profile line: the text before the first tab."""
    return F.get(F.split(_col(line), TAB, 2), 0)


def profile_keywords(line: Column | str) -> Column:
    """Keywords of a profile line: tokens after the first tab.

    Split on single spaces with empty tokens dropped, so one or two separating
    spaces give the same tokens; repeats stay in written order.
    """
    rest = F.get(F.split(_col(line), TAB, 2), 1)
    return F.array_remove(F.split(rest, " ", -1), "")
