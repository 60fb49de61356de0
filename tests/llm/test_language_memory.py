import tracemalloc

from pyspark.sql import functions as F

from tablewright.llm.language import fit_language


def test_fitted_rows_take_little_memory_on_the_driver(spark):
    # random letters, made up for the test: nearly every n-gram of a text is a new one
    letters = F.transform(F.sequence(F.lit(1), F.lit(4000)), lambda i: F.char(F.lit(97) + F.pmod(F.xxhash64("doc_id", i), F.lit(26)).cast("int")))
    texts = spark.range(200).select(F.col("id").alias("doc_id"), F.array_join(letters, "").alias("text"), F.lit("x").alias("lang"))
    tracemalloc.start()
    fit_language(texts, epochs=0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40e6  # over a million n-grams
