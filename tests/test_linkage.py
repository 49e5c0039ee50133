"""Record linkage: check digits, RUT forms and recovering held-out spellings."""

from __future__ import annotations

from pyspark.sql import functions as F

from regshift.operators.linkage import check_digit, link_records
from regshift.plans import source


def test_check_digit_rule(spark):
    # Invented RUT bodies with their modulo-11 check digits worked out by hand.
    cases = {2001276: "5", 11111111: "1", 1: "9", 12345678: "5", 7: "8", 6: "K", 0: "0"}
    df = spark.createDataFrame([(k,) for k in cases], "b long")
    got = dict(df.select("b", check_digit(F.col("b")).alias("d")).collect())
    assert got == cases


def test_respelled_ruts_link_back_to_their_person(spark, small_dir):
    users = spark.read.parquet(f"{small_dir}/usuario.parquet").where(F.col("rut").rlike("^[0-9]{7,8}$"))
    sample = users.limit(40)
    # Held-out copies of real rows with the RUT re-typed in dotted and hyphen forms.
    def dotted(c):
        s = F.lpad(c, 8, "0")
        return F.concat_ws(".", F.substring(s, 1, 2), F.substring(s, 3, 3), F.substring(s, 6, 3))
    body = F.col("rut").cast("long")
    respelled = sample.withColumn("rut", F.concat(dotted(F.col("rut")), F.lit("-"), check_digit(body)))
    out = link_records(users.unionByName(respelled))
    rows = out.where(F.col("rut_form") == "dotted").collect()
    assert rows and all(r["check_ok"] and r["linked"] and r["n_rows"] >= 2 for r in rows)


def test_linkage_job_covers_every_row(spark, odd_dir):
    df = source.person_record_linkage(spark, odd_dir)
    assert df.count() == spark.read.parquet(f"{odd_dir}/usuario.parquet").count()


def test_mistyped_digits_and_names_are_found(spark, small_dir):
    users = spark.read.parquet(f"{small_dir}/usuario.parquet").where(
        F.col("rut").rlike("^2[0-9]{6}$") & (F.trim("apem") != "") & (F.trim("nom1") != "") & (F.trim("apep") != ""))
    # Held-out copies made up for the test: one digit of the RUT, or one letter of the first name, typed wrongly.
    digit = users.withColumn("rut", F.concat(F.lit("7"), F.substring("rut", 2, 6))).withColumn("nom2", F.lit("digit"))
    letter = users.withColumn("nom1", F.concat("nom1", F.lit("x"))).withColumn("nom2", F.lit("letter"))
    found = link_records(users.unionByName(digit)).where("rut LIKE '7%'").agg(
        F.avg((F.col("person_id") < 7000000).cast("double"))).first()[0]
    named = link_records(users.unionByName(letter)).where("nom1 LIKE '%x'").agg(F.avg(F.col("linked").cast("double"))).first()[0]
    assert found >= 0.99 and named >= 0.95
    # Of the rows as they are, hardly any two people merge.
    merged = link_records(users).agg(F.avg((F.col("person_id") != F.col("person_key")).cast("double"))).first()[0]
    assert merged <= 0.01


def test_similar_people_stay_apart(spark):
    # Invented people: only the second row is the first one's with a digit mistyped.
    rows = [("2001446", "Ana", "Soto", "Paz"), ("2001447", "ANA", "Soto ", "Paz"), ("2001448", "Ana", "Soto", "Lagos"),
            ("2009946", "Ana", "Soto", "Paz"), ("0", "Ana", "Soto", "Paz"), (None, "Ana", "Soto", "Paz"), ("2001449", "Ana", "Soto", None)]
    users = spark.createDataFrame([(*r, None, None, 1) for r in rows],
                                  "rut string, nom1 string, apep string, apem string, fecha_ini date, fecha_fin date, id_tipo_us long")
    got = {r["rut"]: r["person_id"] for r in link_records(users).collect()}
    assert got == {"2001446": 2001446, "2001447": 2001446, "2001448": 2001448, "2009946": 2009946, "0": None, None: None, "2001449": 2001449}
