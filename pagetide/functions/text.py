"""Column expressions for parsing titles, comments and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title prefixes that identify a namespace. All other titles belong to the main namespace.
NAMESPACES = ("Talk", "User", "User_talk", "File", "Category", "Template", "Draft")
MAIN_NAMESPACE = "Main"

# Delimiters around the target title in a redirect comment.
REDIRECT_OPEN = "Redirect to [["
REDIRECT_CLOSE = "]]"


def says_true(flag: Column) -> Column:
    """Return whether ``flag`` equals "true", ignoring case. A cast would also accept "1" and "yes"."""
    return F.coalesce(flag.rlike(r"(?i)\Atrue\z"), F.lit(False))


def title_namespace(title: Column) -> Column:
    """Extract the namespace before the first colon in ``title``, defaulting to the main namespace."""
    prefix = F.substring_index(title, ":", 1)
    return F.when(title.contains(":") & prefix.isin(*NAMESPACES), prefix).otherwise(
        MAIN_NAMESPACE
    )


def redirect_target(comment: Column) -> Column:
    """Extract the non-empty target title from a redirect ``comment``, or return null for any other comment."""
    target_length = F.length(comment) - len(REDIRECT_OPEN + REDIRECT_CLOSE)
    is_redirect = (
        comment.startswith(REDIRECT_OPEN)
        & comment.endswith(REDIRECT_CLOSE)
        & (target_length > 0)
    )
    return F.when(
        is_redirect, F.substring(comment, len(REDIRECT_OPEN) + 1, target_length)
    )
