"""Association rule mining for external calls that co-occur in a scope, such as `open` and `close`."""

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_remove,
    col,
    collect_list,
    explode,
    sort_array,
)

from codeloom.operators.calls import external_calls
from codeloom.operators.graph import Graph
from codeloom.operators.relational import skew_join
from codeloom.schemas import FILE_KEY
from codeloom.workspace import checkpoint

_BASKET_KEY = [*FILE_KEY, "scope"]


def _find_frequent_itemsets(items: DataFrame, min_support: int) -> DataFrame:
    """Return itemsets of up to three `labels` that occur in at least `min_support` baskets, with their `support`.

    Infrequent labels are pruned first, which bounds basket size by the number of frequent labels. PrefixSpan over
    one-element sequences then grows itemsets without candidate generation and, unlike FP-growth, can cap their size.
    """
    frequent_items = items.groupBy("symbol").count().filter(col("count") >= min_support)
    baskets = skew_join(items, frequent_items, ["symbol"], "left_semi").groupBy(
        *_BASKET_KEY
    )
    baskets = checkpoint(
        baskets.agg(array(collect_list("symbol")).alias("sequence")).select("sequence")
    )
    prefix_span = PrefixSpan(
        minSupport=(min_support - 0.5) / max(baskets.count(), min_support),
        maxPatternLength=3,
    )
    patterns = prefix_span.findFrequentSequentialPatterns(baskets)
    return checkpoint(
        patterns.select(
            sort_array(col("sequence")[0]).alias("labels"), col("freq").alias("support")
        )
    )


def mine_association_rules(
    graph: Graph,
    min_support: int = 3,
    min_support_ratio: float = 0.005,
    min_confidence: float = 0.6,
) -> DataFrame:
    """Mine rules in which one or two external calls imply another, and count the scopes that violate each rule.

    A basket is the set of external symbols called in one scope of one file.
    """
    items = checkpoint(external_calls(graph).distinct())
    num_baskets = items.select(*_BASKET_KEY).distinct().count()
    itemsets = _find_frequent_itemsets(
        items,
        max(min_support, math.ceil(num_baskets * Fraction(str(min_support_ratio)))),
    )

    support = col("support")
    antecedent_support = col("antecedent_support")
    confidence = support / antecedent_support
    rules = (
        itemsets.withColumn("consequent", explode("labels"))
        .withColumn("antecedent", array_remove("labels", col("consequent")))
        .withColumn("alone", array("consequent"))
        .join(itemsets.toDF("antecedent", "antecedent_support"), "antecedent")
        .join(itemsets.toDF("alone", "consequent_support"), "alone")
    )
    return rules.filter(confidence >= min_confidence).select(
        array_min("antecedent").alias("first_label"),
        array_max("antecedent").alias("last_label"),
        "consequent",
        support,
        confidence.alias("confidence"),
        (confidence * num_baskets / col("consequent_support")).alias("lift"),
        (antecedent_support - support).alias("violations"),
    )
