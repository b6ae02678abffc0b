"""Map the raw modality values in the source feeds to five canonical modality groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    nullif,
    regexp_replace,
    upper,
    when,
)

from scanledger.functions.columns import ColumnOrName, as_column

# Exact-match aliases for each group.
MODALITY_ALIASES = {
    "XRAY": ("XR", "XRAY", "X-RAY"),
    "CT": ("CT",),
    "MRI": ("MRI", "MR"),
    "US": ("US", "ULTRASOUND"),
}
OTHER = "OTHER"
GROUPS = (*MODALITY_ALIASES, OTHER)

# Known exam types within ``OTHER`` and their aliases.
OTHER_EXAM_ALIASES = {"NM": ("NM",), "PET": ("PET", "PT"), "MAMMO": ("MAMMO", "MG")}

_GROUP_BITS = {group: 1 << position for position, group in enumerate(GROUPS)}


def modality_group(modality: ColumnOrName = "modality") -> Column:
    """Map a modality to its group, matching case and whitespace exactly. Unknown values and nulls map to ``OTHER``."""
    modality = as_column(modality)
    matches = [
        when(modality.isin(*aliases), group)
        for group, aliases in MODALITY_ALIASES.items()
    ]
    return coalesce(*matches, lit(OTHER))


def normalize_modality(modality: ColumnOrName = "modality") -> Column:
    """Keep only ASCII letters and uppercase them, removing differences in padding, hyphenation and case."""
    return upper(regexp_replace(modality, "[^A-Za-z]+", ""))


def exam_type(modality: ColumnOrName = "modality") -> Column:
    """Map a modality to its exam type, ignoring case and padding.

    Unknown codes are returned in normalized form, and values that are null or empty after normalization return null.
    Unlike ``modality_group``, this distinguishes the unrelated exam types within ``OTHER``.
    """
    code = normalize_modality(modality)
    matches = [
        when(code.isin(*aliases), exam)
        for exam, aliases in (MODALITY_ALIASES | OTHER_EXAM_ALIASES).items()
    ]
    return coalesce(*matches, nullif(code, lit("")))


def modality_bit(modality: ColumnOrName = "modality") -> Column:
    """Encode a modality's group as a bit flag, so ``bit_or`` can aggregate groups into a fixed-size bitmask."""
    modality = as_column(modality)
    matches = [
        when(modality.isin(*aliases), _GROUP_BITS[group])
        for group, aliases in MODALITY_ALIASES.items()
    ]
    return coalesce(*matches, lit(_GROUP_BITS[OTHER]))


def has_group(bitmask: ColumnOrName, group: str) -> Column:
    """Return whether a bitmask of ``modality_bit`` flags contains the given group."""
    return as_column(bitmask).bitwiseAND(_GROUP_BITS[group]) != 0


def group_names(bitmask: ColumnOrName) -> Column:
    """Decode a modality bitmask into comma-separated group names in alphabetical order."""
    return concat_ws(
        ",", *[when(has_group(bitmask, group), group) for group in sorted(GROUPS)]
    )
