"""Header rules for raw extracts.

A raw extract names a dimension ``x`` three ways: ``x_code`` (the code),
``x_en`` and ``x_es`` (English and Spanish labels). Cleaning keeps the codes
and English labels, drops Spanish labels and observation metadata, strips the
English suffix and normalises the rest. All rules work on names, so columns
they do not know pass through; the renames are applied in one projection.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame


class HeaderCollisionError(ValueError):
    """Two or more raw columns would get the same cleaned name."""


@dataclass(frozen=True)
class HeaderRules:
    """Name rules of one extract layout. Matching is exact and case-sensitive."""

    english_suffix: str = "_en"
    spanish_suffix: str = "_es"
    # Observation metadata that cleaning discards.
    metadata_columns: tuple[str, ...] = (
        "confidencialidad_observacion_en",
        "confidencialidad_observacion_es",
        "notas_observacion",
        "estado_observacion_en",
        "estado_observacion_es",
        "estado_observacion_code",
    )

    def is_dropped(self, name: str) -> bool:
        return name.endswith(self.spanish_suffix) or name in self.metadata_columns

    def surviving(self, names: Iterable[str]) -> list[str]:
        """Names kept after dropping Spanish labels and metadata, in their order."""
        return [n for n in names if not self.is_dropped(n)]

    def strip_language_suffix(self, name: str) -> str:
        """The name without a final English suffix; only the end counts."""
        suffix = self.english_suffix
        return name[: -len(suffix)] if suffix and name.endswith(suffix) else name

    @staticmethod
    def snake_case(name: str) -> str:
        """Trimmed, lower-cased, spaces to underscores; punctuation stays."""
        return name.strip().lower().replace(" ", "_")

    def clean_name(self, name: str) -> str:
        return self.snake_case(self.strip_language_suffix(name))

    def renames(self, names: Sequence[str]) -> list[tuple[str, str]]:
        """(raw, cleaned) for every surviving name, in column order."""
        return [(n, self.clean_name(n)) for n in self.surviving(names)]

    def collisions(self, names: Sequence[str]) -> dict[str, list[str]]:
        """Cleaned names that two or more surviving raw names map to, with those raw names sorted."""
        groups: dict[str, list[str]] = {}
        for raw, clean in self.renames(names):
            groups.setdefault(clean, []).append(raw)
        return {clean: sorted(raws) for clean, raws in groups.items() if len(raws) > 1}


DEFAULT_RULES = HeaderRules()

#: Extracts as the statistics office publishes them: upper-case names, languages after a hash sign.
PUBLISHED_RULES = HeaderRules(
    english_suffix="#en",
    spanish_suffix="#es",
    metadata_columns=(
        "CONFIDENCIALIDAD_OBSERVACION#en",
        "CONFIDENCIALIDAD_OBSERVACION#es",
        "NOTAS_OBSERVACION",
        "ESTADO_OBSERVACION#en",
        "ESTADO_OBSERVACION#es",
        "ESTADO_OBSERVACION_CODE",
    ),
)


def rules_for(names: Iterable[str]) -> HeaderRules:
    """The rules that fit a header, told by how it marks English labels."""
    return PUBLISHED_RULES if any(n.endswith(PUBLISHED_RULES.english_suffix) for n in names) else DEFAULT_RULES


def drop_columns(df: DataFrame, rules: HeaderRules = DEFAULT_RULES) -> DataFrame:
    """Drop Spanish label columns and observation metadata; absent names are ignored."""
    return df.drop(*[n for n in df.columns if rules.is_dropped(n)])


def strip_language_suffix(df: DataFrame, rules: HeaderRules = DEFAULT_RULES) -> DataFrame:
    """Remove a final English suffix from every column name."""
    return df.toDF(*[rules.strip_language_suffix(n) for n in df.columns])


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Trim, lower-case and turn spaces into underscores in every column name."""
    return df.toDF(*[HeaderRules.snake_case(n) for n in df.columns])


def check_header(names: Sequence[str], rules: HeaderRules = DEFAULT_RULES) -> None:
    """Fail, naming the raw columns, when cleaned names would coincide."""
    found = rules.collisions(names)
    if found:
        detail = "; ".join(f"{clean!r} from {', '.join(map(repr, raws))}" for clean, raws in sorted(found.items()))
        raise HeaderCollisionError(f"raw columns collide after cleaning: {detail}")


def clean_header(df: DataFrame, rules: HeaderRules = DEFAULT_RULES) -> DataFrame:
    """Drop, strip the English suffix and snake-case in one projection.

    Raises :class:`HeaderCollisionError` before any data is read when two raw
    columns would end up under one name.
    """
    check_header(df.columns, rules)
    kept = drop_columns(df, rules)
    return kept.toDF(*[rules.clean_name(n) for n in kept.columns])
