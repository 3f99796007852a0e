"""Mix data sources to target weights using hierarchical token budgets.

Documents are assigned to the leaves of a hierarchy, such as domain, language and source. The token budget is
allocated top-down, with siblings splitting their parent's budget by weight. Each node is capped at its capacity and
its shortfall is redistributed proportionally among its siblings; only what they cannot cover goes to the parent's
siblings.

Each leaf is then sampled in epochs, each with its own seeded order, taking the shortest prefix that meets the budget.
Only the last epoch is truncated, so one weighted quantile per leaf determines the selection. Leaves are never sorted
or collected, and texts are not shuffled as long as the leaf table can be broadcast.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelens.llm.documents import TEXT_OR_EMPTY
from gatelens.operators.lookups import join_lookup
from gatelens.operators.quantiles import values_at_ranks
from gatelens.runtime import checkpoint

WORD_COUNT = rf"regexp_count({TEXT_OR_EMPTY}, r'\S+')"


@dataclass(frozen=True)
class Level:
    """One level of the hierarchy. ``name`` is a SQL expression for a document's node name; null maps to ''.

    ``weights`` are relative among siblings and keyed by node name or by full path as a tuple, which takes
    precedence. Unlisted nodes use ``default``, and a weight of 0 excludes the subtree.
    """

    name: str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in (*self.weights.values(), self.default)
        ):
            raise ValueError("weights must be finite and not negative")

    def weight(self, path: Column) -> Column:
        """Return the weight of the last node in ``path``."""
        weight = F.when(F.lit(False), 0.0)
        for key in sorted(self.weights, key=lambda key: isinstance(key, str)):
            matches_key = (
                F.element_at(path, -1) == key
                if isinstance(key, str)
                else path == F.lit(list(key))
            )
            weight = weight.when(matches_key, float(self.weights[key]))
        return weight.otherwise(float(self.default))


@dataclass(frozen=True)
class Mixture:
    """Configuration for a training set of ``total_tokens``, which defaults to the corpus token count.

    ``tokens`` is a SQL expression for a document's token count. Each document is selected at most ``max_epochs``
    times, even if that leaves the budget unfilled. Documents without tokens, such as null and empty texts, are never
    selected. Rows with the same id, including null, tie in an epoch's order and are selected together. A leaf exceeds
    its budget by less than its last document or group of tied rows. Empty input produces an empty result.
    """

    levels: Sequence[Level]
    total_tokens: int | None = None
    max_epochs: int = 4
    tokens: str = WORD_COUNT
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.levels or self.max_epochs < 1 or (self.total_tokens or 0) < 0:
            raise ValueError(
                "a mixture needs a level, an epoch and a budget that is not negative"
            )

    def budgets(self, documents: DataFrame) -> DataFrame:
        """Return each ``leaf`` (a path of node names) with its tokens ``available`` per epoch and its ``budget``."""
        return self._budgets(self._placed(documents))

    def select(self, documents: DataFrame) -> DataFrame:
        """Return one row per selected document and epoch, with the input columns in a ``document`` struct.

        The other columns are ``leaf``, ``n_tokens``, the leaf's ``budget``, the zero-based ``epoch``, and
        ``draw``, a pseudorandom value between 0 and 1 that orders documents within the epoch.
        """
        assigned = self._placed(documents)
        plan = self._plan(checkpoint(assigned.drop("document")))
        epochs = join_lookup(assigned, plan, ["leaf"]).withColumn(
            "epoch", F.expr("explode(sequence(0, last_epoch))")
        )
        with_draws = epochs.withColumn("draw", F.expr(self._draw("epoch")))
        # Use a single predicate so Spark does not push down the n_tokens filter and count the tokens twice.
        selected = with_draws.filter(
            "IF(epoch < last_epoch OR draw <= last_draw, n_tokens, 0) > 0"
        )
        return selected.select(
            "document", "leaf", "n_tokens", "budget", "epoch", "draw"
        )

    def mix(self, documents: DataFrame) -> DataFrame:
        """Return the training set with the input columns. Documents selected in multiple epochs are repeated."""
        return self.select(documents).select("document.*")

    def _placed(self, documents: DataFrame) -> DataFrame:
        names_sql = ", ".join(
            f"coalesce(string({level.name}), '')" for level in self.levels
        )
        token_count_sql = f"greatest(bigint({self.tokens}), 0) AS n_tokens"
        return documents.selectExpr(
            "struct(*) AS document",
            "doc_id",
            f"array({names_sql}) AS leaf",
            token_count_sql,
        )

    def _draw(self, epoch_col: str) -> str:
        return f"shiftrightunsigned(xxhash64({self.seed}L, {epoch_col}, doc_id), 11) / {2**53}D"

    def _budgets(self, assigned: DataFrame) -> DataFrame:
        leaves = (
            assigned.groupBy("leaf")
            .agg(F.expr("sum(n_tokens) AS available"))
            .filter("available > 0")
        )
        leaves = checkpoint(leaves)
        total = (
            leaves.selectExpr("sum(available)").first()[0]
            if self.total_tokens is None
            else self.total_tokens
        )
        for depth, level in enumerate(self.levels, 1):
            leaves = leaves.filter(level.weight(F.slice("leaf", 1, depth)) > 0)
        parents = _share(
            self._nodes(leaves, 1).withColumn("to_share", F.lit(total or 0))
        )
        for depth in range(2, len(self.levels) + 1):
            parent_budgets = parents.selectExpr("path AS parent", "budget AS to_share")
            parents = _share(self._nodes(leaves, depth).join(parent_budgets, "parent"))
        return parents.selectExpr("path AS leaf", "available", "budget")

    def _nodes(self, leaves: DataFrame, depth: int) -> DataFrame:
        nodes = leaves.groupBy(F.slice("leaf", 1, depth).alias("path")).agg(
            F.expr("sum(available) AS available")
        )
        return nodes.withColumns(
            {
                "parent": F.slice("path", 1, depth - 1),
                "weight": self.levels[depth - 1].weight(F.col("path")),
                "capacity": F.col("available") * self.max_epochs,
            }
        )

    def _plan(self, assigned: DataFrame) -> DataFrame:
        """Compute each leaf's ``last_epoch`` and that epoch's sampling cutoff, ``last_draw``, if any."""
        budgets = checkpoint(
            self._budgets(assigned).selectExpr(
                "leaf",
                "budget",
                "int(budget DIV available) AS last_epoch",
                "budget % available AS rest",
            )
        )
        partial_epoch = join_lookup(
            assigned.filter("n_tokens > 0"), budgets.filter("rest > 0"), ["leaf"]
        )
        draws = partial_epoch.selectExpr(
            "leaf", "rest", f"{self._draw('last_epoch')} AS value", "n_tokens AS weight"
        )
        cutoffs = values_at_ranks(draws, ["leaf", "rest"], {"last_draw": "rest"})
        return checkpoint(
            budgets.join(cutoffs.select("leaf", "last_draw"), "leaf", "left")
        )


def _share(children: DataFrame) -> DataFrame:
    """Allocate each parent's budget in whole tokens: a child gets its weight times a common rate, capped at capacity.

    Children saturate in order of capacity per unit weight. Assuming the first k are saturated gives a lower bound on
    the rate for the rest. The bound is exact for some k, so the maximum over all k is the correct rate.
    """
    prefix_window = "PARTITION BY parent ORDER BY capacity / weight, path"
    suffix_window = "PARTITION BY parent ORDER BY capacity / weight DESC, path DESC"
    rate_sql = f"(to_share - sum(capacity) OVER ({prefix_window}) + capacity) / sum(weight) OVER ({suffix_window})"
    exact_budget_sql = "CAST(least(capacity, weight * max(rate) OVER (PARTITION BY parent)) AS decimal(28, 9))"
    allocated = children.withColumn("rate", F.expr(rate_sql)).withColumn(
        "exact", F.expr(exact_budget_sql)
    )
    cumulative = allocated.withColumn(
        "reached", F.expr(f"sum(exact) OVER ({prefix_window})")
    )
    return cumulative.selectExpr(
        "path", "available", "bigint(round(reached) - round(reached - exact)) AS budget"
    )
