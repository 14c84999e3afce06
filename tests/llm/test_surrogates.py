"""Surrogates across a whole corpus. All names, addresses and numbers here are made up."""

from pyspark.sql import functions as F

from scoremart.llm import surrogates


def rewritten(spark, texts, **extra):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    out = surrogates.replace_personal_data(rows.withColumns({c: F.lit(v) for c, v in extra.items()}), b"k")
    return [r.text for r in out.orderBy("doc_id").collect()], out


def test_a_name_has_one_surrogate_in_every_role(spark):
    texts, _ = rewritten(spark, ["Frau Anna Keller came.", "Frau Anna left.", "My name is Anna.", "Anna is not introduced here.", "Herr Keller"])
    anna, keller = texts[0].split()[1:3]
    assert texts[1] == f"Frau {anna} left." and texts[2] == f"My name is {anna}."
    assert texts[4] == f"Herr {keller}" and anna != keller and "Anna" not in anna
    assert anna.lower().endswith(tuple(surrogates.ENDINGS["latin"]["f"]))
    assert texts[3] == "Anna is not introduced here."


def test_names_are_found_after_introductions_in_other_scripts(spark):
    texts, _ = rewritten(spark, ["Привет, меня зовут Борис Орлов.", "ich heiße Jörg", "my name is not given"])
    assert "Борис" not in texts[0] and "Орлов" not in texts[0] and "меня зовут" in texts[0]
    assert texts[1].startswith("ich heiße ") and "Jörg" not in texts[1] and texts[2] == "my name is not given"


def test_a_full_range_of_addresses_gets_distinct_unused_ones(spark):
    octet = lambda shift: F.shiftright("id", shift).bitwiseAND(255).cast("string")
    full = spark.range(1 << 16).select(F.lit("ip").alias("kind"), F.concat(F.lit("192.168."), octet(8), F.lit("."), octet(0)).alias("value"))
    drawn = surrogates.collisions(full, b"k").collect()
    new = {surrogates.surrogate(r.drawn_as, r.value, b"k", r.attempt) for r in drawn}
    assert len(drawn) == len(new) == 1 << 16 and all(a.startswith("10.") for a in new)


def test_columns_of_the_table_stay(spark):
    texts = [f"Mr Name{chr(97 + i // 26)}{chr(97 + i % 26)} 10.0.0.{i}" for i in range(200)] + ["Frau Anna Li", "Frau Anna"]
    _, out = rewritten(spark, texts, _id="a", _retried="b", retried="c", of_doc="d")
    assert out.columns == ["doc_id", "text", "_id", "_retried", "retried", "of_doc", "n_replaced"]
    assert {tuple(r) for r in out.select("_id", "_retried", "retried", "of_doc").distinct().collect()} == {("a", "b", "c", "d")}
