"""Normalisation and matching of column headings, which vary across branches and export tools."""

import re
import unicodedata
from collections.abc import Iterable, Mapping


def remove_accents(text: str) -> str:
    """Apply Unicode NFKD normalisation and remove combining marks."""
    return "".join(
        char
        for char in unicodedata.normalize("NFKD", text)
        if unicodedata.category(char)[0] != "M"
    )


def heading_name(heading: str) -> str:
    """The column name that a heading spells: '*Nome / Razão Social' spells 'nome_razao_social'."""
    return "_".join(re.findall(r"[^*/_\s]+", remove_accents(heading))).lower()


def resolve_column_positions(
    headings: Iterable[str], synonyms: Mapping[str, str]
) -> dict[str, int]:
    """Map each canonical column name to its index in the header, keeping the first occurrence of duplicates."""
    positions: dict[str, int] = {}
    for position, name in enumerate(map(heading_name, headings)):
        positions.setdefault(synonyms.get(name, name), position)
    return positions
