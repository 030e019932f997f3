"""The census codebook, which maps answer codes to labels and determines the published columns."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexastat.functions.expressions import quoted, text_literal

THEMES = ("activite", "demographie", "habitat", "mobilite")
IGNORED = "IGNORE"

CODE_WIDTH = 3

# The number of students is the first variable in the activity tables.
LEADING_VARIABLES = ("INEEM",)

# Labels become columns, so the codebook is collected and inlined in the query plan. Real ones have under 1,000 entries.
MAX_ENTRIES = 20_000


def pad_code(code: str) -> Column:
    """Zero-pad an answer code to three characters. Longer codes are not truncated, so `C2018` and `C2019` differ."""
    return F.expr(
        f"if(length({code}) < {CODE_WIDTH}, lpad({code}, {CODE_WIDTH}, '0'), {code})"
    )


def entries(logement_valeurs: DataFrame) -> DataFrame:
    """Return the distinct `theme`, `cod_var`, padded `code` and `libelle` rows of the raw codebook."""
    padded = logement_valeurs.withColumn("code", pad_code("cod_mod"))
    return padded.selectExpr(
        "theme", "cod_var", "code", "libelle_a_afficher_apres_aggregation AS libelle"
    ).distinct()


@dataclass(frozen=True)
class Variable:
    """A census question with its theme and a mapping of padded codes to labels. Several codes may share a label."""

    name: str
    theme: str
    label_by_code: dict[str, str]

    @property
    def column(self) -> str:
        """The census column that holds the answers."""
        return self.name.lower()

    @property
    def labels(self) -> list[str]:
        """The distinct labels, ordered by code."""
        return list(dict.fromkeys(self.label_by_code.values()))

    @property
    def label_by_answer(self) -> dict[str, str]:
        """Labels keyed by every padding variant of a code (`002`, `02`, `2`), to avoid padding each answer."""
        return {
            code[offset:]: label
            for code, label in self.label_by_code.items()
            for offset in range(CODE_WIDTH + 1)
            if code[offset:].rjust(CODE_WIDTH, "0") == code
        }

    def label(self) -> Column:
        """Return a column with each dwelling's label, or null for a missing, unknown or ignored code."""
        map_args = ", ".join(
            text_literal(text) for pair in self.label_by_answer.items() for text in pair
        )
        return F.expr(f"try_element_at(map({map_args}), {quoted(self.column)})")


@dataclass(frozen=True)
class Codebook:
    """The published variables, plus the names of all codebook variables, including ignored ones."""

    published: tuple[Variable, ...]
    names: tuple[str, ...]

    @classmethod
    def read(
        cls,
        logement_valeurs: DataFrame,
        leading_variables: Iterable[str] = LEADING_VARIABLES,
    ) -> "Codebook":
        """Read the raw codebook, rejecting codes with multiple labels and labels shared between variables.

        Published columns are ordered by variable name, with `leading_variables` first.
        """
        sort_keys = ~F.col("cod_var").isin(list(leading_variables)), "cod_var", "code"
        rows = entries(logement_valeurs).orderBy(*sort_keys).take(MAX_ENTRIES + 1)
        if len(rows) > MAX_ENTRIES:
            raise ValueError(f"The codebook has more than {MAX_ENTRIES} entries")
        validate_unique(
            "Codes with several labels or themes",
            ((row.cod_var, row.code) for row in rows),
        )

        labels_by_variable = defaultdict(dict)
        for theme, name, code, label in rows:
            if theme != IGNORED:
                labels_by_variable[name, theme][code] = label
        published = tuple(
            Variable(name, theme, labels)
            for (name, theme), labels in labels_by_variable.items()
        )
        validate_unique(
            "Labels that collide",
            (label.lower() for variable in published for label in variable.labels),
        )
        return cls(published, tuple(sorted({row.cod_var for row in rows})))

    def variables(self, *themes: str) -> list[Variable]:
        """Return the published variables for the given themes, or for all themes if none are given."""
        return [
            variable
            for variable in self.published
            if not themes or variable.theme in themes
        ]

    def variable(self, name: str) -> Variable:
        """Look up a published variable by name."""
        for variable in self.published:
            if variable.name == name:
                return variable
        raise KeyError(f"The codebook publishes no variable {name}")

    def variables_with(self, labels: Iterable[str]) -> list[Variable]:
        """Return the published variables that have any of the given labels."""
        label_set = set(labels)
        return [
            variable
            for variable in self.published
            if label_set.intersection(variable.labels)
        ]

    def labels(self, *themes: str) -> list[str]:
        """Return the labels for the given themes, or for all themes if none are given."""
        return [
            label for variable in self.variables(*themes) for label in variable.labels
        ]


def validate_unique(message: str, values: Iterable) -> None:
    """Raise a `ValueError` listing the duplicates in `values`, if any."""
    duplicates = sorted(value for value, count in Counter(values).items() if count > 1)
    if duplicates:
        raise ValueError(f"{message}: {duplicates}")
