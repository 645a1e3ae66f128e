"""Document quality by a sparse ensemble of readable rules.

Shallow trees over text statistics are grown on the labelled documents.  Every path from a root to a node
is a rule, a conjunction of thresholds such as ``capital_share > 0.4 AND words > 20``.  A logistic
regression with an L1 penalty weighs the rules and drops most of them.  What remains is compiled into one
Spark column expression, so scoring is a projection over the statistics.

Scores depend on the text alone.  Defined results: null and empty texts have zero for every statistic and
are scored like any text; rows with a null label or no label aren't learned from; repeated rows score
alike; with no label, or only one, to learn from, every score is the share of label 1 (1 without any).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.exact_dedup import drop_rows, text_digest
from pitwall.llm.text_stats import STATISTICS, statistics_column
from pitwall.llm.toxicity import held_out

TREES = 12
DEPTH = 3
PENALTY = 0.001

#: (statistic, whether it must be above the threshold, threshold)
Condition = tuple[str, bool, float]
Rule = frozenset[Condition]


def _holds(rule: Rule) -> Column:
    parts = [F.col(f"stats.{name}") > limit if above else F.col(f"stats.{name}") <= limit
             for name, above, limit in sorted(rule)]
    return F.expr("true") if not parts else parts[0] if len(parts) == 1 else _all(parts)


def _all(parts: list[Column]) -> Column:
    first, *rest = parts
    for part in rest:
        first = first & part
    return first


@dataclass
class RuleModel:
    rules: list[tuple[Rule, float]]
    intercept: float

    def score(self) -> Column:
        """The score as an expression over the struct column ``stats``."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(_holds(rule), weight).otherwise(0.0)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))

    def describe(self) -> list[str]:
        """The rules in words, the weightiest first."""
        return [f"{weight:+.2f} if " + " and ".join(f"{n} {'>' if up else '<='} {x:.4g}" for n, up, x in sorted(rule))
                for rule, weight in sorted(self.rules, key=lambda x: -abs(x[1]))]


def _paths(node, path: Rule = frozenset()) -> Iterator[Rule]:
    if path:
        yield path
    if node.subtreeDepth() > 0:
        split = node.split()
        name, limit = STATISTICS[split.featureIndex()], split.threshold()
        yield from _paths(node.leftChild(), path | {(name, False, limit)})
        yield from _paths(node.rightChild(), path | {(name, True, limit)})


def fit(labelled: DataFrame) -> RuleModel:
    """Learn from rows with ``stats`` and ``label`` (0 or 1); all of them, at any size."""
    rows = labelled.where("label IS NOT NULL").select(
        "stats", F.col("label").cast("double").alias("label"),
        array_to_vector(F.array(*[F.col(f"stats.{n}") for n in STATISTICS])).alias("features")).checkpoint()
    n, positive = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < positive < n:
        return RuleModel([], 30.0 if positive == n else -30.0)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1, minInstancesPerNode=3,
                                    featureSubsetStrategy="onethird").fit(rows)
    rules = sorted({r for tree in forest.trees for r in _paths(tree._call_java("rootNode"))}, key=sorted)
    held = F.array(*[F.when(_holds(r), 1.0).otherwise(0.0) for r in rules])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60)
    fitted = lasso.fit(rows.select("label", array_to_vector(held).alias("features")).checkpoint())
    weights = fitted.coefficients.toArray()
    return RuleModel([(r, float(w)) for r, w in zip(rules, weights) if w], float(fitted.intercept))


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document ``doc_id``, ``digest`` of its text, ``held_out`` and ``score``.

    The texts are read once, for their statistics.  A third of the labels is never learned from.
    """
    own = docs.select("doc_id", text_digest(F.col("text")).alias("digest"), held_out(3, 1).alias("held_out"),
                      statistics_column(F.col("text")).alias("stats")).checkpoint()
    learned = own.where("NOT held_out").join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id")
    return own.select("doc_id", "digest", "held_out", fit(learned).score().alias("score"))


def keep_good(docs: DataFrame, labels: DataFrame, decision: float = 0.5) -> DataFrame:
    """The documents whose score reaches ``decision``, with their own columns; repeated ones as often as they come."""
    return drop_rows(docs, scored(docs, labels).where(F.col("score") < decision))


def quality_scores(docs: DataFrame, labels: DataFrame, decision: float = 0.5) -> DataFrame:
    return scored(docs, labels).select("doc_id", "held_out", "score",
                                       (F.col("score") >= decision).cast("int").alias("predicted"))


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every whole text of ``documents`` as ``labels.quality`` marks it."""
    return quality_scores(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                          spark.read.parquet(f"{tables_dir}/labels.parquet"))
