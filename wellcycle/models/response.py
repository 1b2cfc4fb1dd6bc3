"""Response models: polynomials in the inputs, evaluated and differentiated as Spark expressions."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellcycle.functions.numeric import clamp_unchecked, number, total
from wellcycle.schema import INPUT_COLUMNS, OUTCOMES


@dataclass(frozen=True)
class Term:
    """One term of an outcome's polynomial: ``coefficient`` times the product of the inputs in ``factors``."""

    outcome: str
    factors: tuple[str, ...]
    coefficient: float


@dataclass(frozen=True)
class ResponseModel:
    """Polynomial model of rate and speed. Inputs listed in ``limits`` are clamped to their range first."""

    terms: tuple[Term, ...]
    limits: Mapping[str, tuple[float, float]] = field(default_factory=dict)

    @classmethod
    def from_table(
        cls, terms_df: DataFrame, known_inputs: Sequence[str] = INPUT_COLUMNS
    ) -> "ResponseModel":
        """Load a model from the ``term_id``, ``outcome``, ``input_a``, ``input_b`` and ``coefficient`` columns.

        A null input is treated as 1. Like terms are summed first, so the number of rows collected to the driver is
        bounded by the number of known input pairs, regardless of table size.
        """
        grouped = terms_df.filter(F.col("outcome").isin(*OUTCOMES)).groupBy(
            "outcome", "input_a", "input_b"
        )
        summed_df = grouped.agg(
            F.min("term_id").alias("term_id"), F.sum("coefficient").alias("coefficient")
        )
        terms = []
        max_terms = len(OUTCOMES) * (len(known_inputs) + 1) ** 2
        # Any max_terms + 1 rows must include an unknown input, so the limit cannot hide one.
        for row in summed_df.orderBy("term_id").limit(max_terms + 1).collect():
            factors = tuple(
                name for name in (row.input_a, row.input_b) if name is not None
            )
            if not set(factors) <= set(known_inputs):
                raise ValueError(
                    f"term {row.term_id} names an unknown input: {factors}"
                )
            terms.append(Term(row.outcome, factors, row.coefficient))
        return cls(tuple(terms))

    @property
    def inputs(self) -> tuple[str, ...]:
        """The inputs referenced by at least one term."""
        return tuple(
            dict.fromkeys(name for term in self.terms for name in term.factors)
        )

    @property
    def outcomes(self) -> tuple[str, ...]:
        """The outcomes with at least one term."""
        return tuple(
            outcome
            for outcome in OUTCOMES
            if any(term.outcome == outcome for term in self.terms)
        )

    def value(self, outcome: str, **overrides: str) -> str:
        """Return the prediction as a SQL expression. ``overrides`` substitutes expressions for input columns."""
        return total(
            [
                self._product(t.coefficient, t.factors, overrides)
                for t in self.terms
                if t.outcome == outcome
            ]
        )

    def slope(self, outcome: str, wrt: str, **overrides: str) -> str:
        """Return the partial derivative of the prediction with respect to input ``wrt``, as a SQL expression."""
        term_exprs = [
            self._product(
                term.coefficient, term.factors[:i] + term.factors[i + 1 :], overrides
            )
            for term in self.terms
            for i, name in enumerate(term.factors)
            if term.outcome == outcome and name == wrt
        ]
        if wrt not in self.limits:
            return total(term_exprs)
        return f"IF({self._factor(wrt, overrides)} = {overrides.get(wrt, wrt)}, {total(term_exprs)}, 0D)"

    def condense(
        self, free_inputs: Sequence[str], **overrides: str
    ) -> tuple["ResponseModel", dict[str, str]]:
        """Return an equivalent polynomial in ``free_inputs``, and the SQL expressions for its coefficient columns.

        Everything that depends on the other inputs is precomputed in those columns, so a search that varies only the
        free inputs evaluates it once.
        """
        groups = defaultdict(list)
        for term in self.terms:
            groups[
                term.outcome,
                tuple(sorted(name for name in term.factors if name in free_inputs)),
            ].append(term)
        terms, columns = [], {}
        for (outcome, free_factors), group in groups.items():
            if all(len(term.factors) == len(free_factors) for term in group):
                terms += group
                continue
            column = "_by_".join((f"{outcome}_part", *free_factors))
            fixed = [
                (
                    term.coefficient,
                    [name for name in term.factors if name not in free_inputs],
                )
                for term in group
            ]
            columns[column] = total(
                [
                    self._product(coefficient, factors, overrides)
                    for coefficient, factors in fixed
                ]
            )
            terms.append(Term(outcome, (column, *free_factors), 1.0))
        return ResponseModel(tuple(terms), self.limits), columns

    def score(self, examples_df: DataFrame) -> DataFrame:
        """Add the ``pred_rate`` and ``pred_speed`` columns."""
        return examples_df.selectExpr(
            "*", *(f"{self.value(outcome)} AS pred_{outcome}" for outcome in OUTCOMES)
        )

    def _product(
        self, coefficient: float, factors: Sequence[str], overrides: Mapping[str, str]
    ) -> str:
        return " * ".join(
            [number(coefficient), *(self._factor(name, overrides) for name in factors)]
        )

    def _factor(self, name: str, overrides: Mapping[str, str]) -> str:
        value = overrides.get(name, name)
        return (
            clamp_unchecked(value, *self.limits[name]) if name in self.limits else value
        )
