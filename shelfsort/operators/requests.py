"""Scoring requests: deduplication, routing, drift checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsort.functions.text import strip_space
from shelfsort.operators.joins import lookup_join
from shelfsort.plans import registry
from shelfsort.schema import DEFAULT_MANUFACTURER

PAYLOAD = ["sent_at", "algorithm", "main_text", "add_text", "manufacturer"]
REQUEST_COLUMNS = ["request_id", "sent_at", "received_at", *PAYLOAD[1:]]


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per request id: its payload, earliest receipt and receipt count.

    A single grouped aggregate; retries of one id meet in one task after the
    map-side partial aggregate has already folded them.
    """
    # Earliest receipt first; should copies disagree, the fuller payload
    # (non-null over null, field by field) wins, so the result never depends
    # on row order.
    # ``epoch - received_at`` is an exact interval that grows as the receipt
    # gets earlier, so one maximum picks the earliest receipt.
    epoch = F.lit(datetime(1970, 1, 1)).cast(requests.schema["received_at"].dataType)
    first = F.max(F.struct((epoch - F.col("received_at")).alias("before"), *PAYLOAD)).alias("r")
    return requests.groupBy("request_id").agg(first, F.count(F.lit(1)).alias("receipts")).select(
        "request_id",
        "r.sent_at",
        (epoch - F.col("r.before")).alias("received_at"),
        "r.algorithm",
        "r.main_text",
        "r.add_text",
        "r.manufacturer",
        "receipts",
    )


def route_column(algorithm: F.Column) -> F.Column:
    """Registry key for a stored algorithm name, or 'rejected'."""
    cleaned = F.lower(strip_space(algorithm))
    mapping = registry.route_aliases()
    route = F.element_at(F.create_map(*[x for k, v in sorted(mapping.items()) for x in (F.lit(k), F.lit(v))]), cleaned)
    return F.coalesce(F.when(cleaned.isNotNull(), route), F.lit("rejected"))


def route_requests(deduped: DataFrame) -> DataFrame:
    """``(request_id, algorithm, route)`` with route lr, nb or rejected."""
    return deduped.select("request_id", "algorithm", route_column(F.col("algorithm")).alias("route"))


def unseen_manufacturers(deduped: DataFrame, manufacturer_index: DataFrame) -> DataFrame:
    """Filled request manufacturers missing from the training index."""
    filled = deduped.select(
        F.coalesce(F.col("manufacturer"), F.lit(DEFAULT_MANUFACTURER)).alias("manufacturer"), "received_at"
    )
    unseen = lookup_join(filled, manufacturer_index.select("manufacturer"), ["manufacturer"], "left_anti")
    return unseen.groupBy("manufacturer").agg(
        F.count(F.lit(1)).alias("requests"), F.min("received_at").alias("first_received")
    )


def out_of_vocabulary(with_terms: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per request: term list lengths and entries whose term training lacks.

    Terms are counted inside each row first, so the join to the vocabulary
    sees each (request, field, term) once with its count.
    """
    from shelfsort.operators.terms import term_frequency

    sized = with_terms.select(
        "request_id",
        F.size("main_terms").cast("int").alias("main_terms_n"),
        F.size("add_terms").cast("int").alias("add_terms_n"),
        "main_terms",
        "add_terms",
    )
    tf = term_frequency(sized.withColumnRenamed("request_id", "id"), keep=())
    known = vocabulary.select("field", "term").withColumn("known", F.lit(True))
    looked_up = lookup_join(tf, known, ["field", "term"], "left")
    unseen = looked_up.filter(F.col("known").isNull()).groupBy(F.col("id").alias("request_id")).agg(
        F.sum(F.when(F.col("field") == "main", F.col("tf")).otherwise(0)).cast("int").alias("main_unseen"),
        F.sum(F.when(F.col("field") == "add", F.col("tf")).otherwise(0)).cast("int").alias("add_unseen"),
    )
    return (
        sized.select("request_id", "main_terms_n", "add_terms_n")
        .join(unseen, "request_id", "left")
        .select(
            "request_id",
            F.col("main_terms_n").alias("main_terms"),
            F.coalesce("main_unseen", F.lit(0)).alias("main_unseen"),
            F.col("add_terms_n").alias("add_terms"),
            F.coalesce("add_unseen", F.lit(0)).alias("add_unseen"),
        )
    )
