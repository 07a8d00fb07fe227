from pyspark.sql import functions as F

from tallyspark.llm.private import private_spans


def test_rare_personal_data_still_teaches_the_tagger(spark):
    # All phone numbers are made up for this test.
    numbers = [f"{word} +1 (555) {200 + 7 * i}-{1000 + 83 * i} {after}" for i, (word, after) in enumerate(
        (w, a) for w in ("call", "phone:", "or", "Reach us at", "tel") for a in ("today", "for help.", "\n", ", please"))]
    plain = spark.range(60_000).select(F.col("id").alias("doc_id"), F.concat(
        F.lit("Order "), "id", F.lit(" of 2024-03-05 holds 12 items at 7.50 each.")).alias("text"))
    rare = spark.createDataFrame([(100_001, " ".join(numbers)), (100_002, "Ask (555) 345-6789 today")],
                                 "doc_id long, text string")
    spans = {r["doc_id"]: r["spans"] for r in private_spans(plain.unionByName(rare)).where("spans <> ''").collect()}
    assert spans.keys() == {100_001, 100_002}
    assert spans[100_002] == "phone:4:18"
