"""Record linkage of legacy user rows whose RUT was typed in different ways.

Each row's RUT text is reduced to its body number (dots, spaces, leading
zeros and a hyphenated check digit removed), and a typed check digit is
verified with the modulo-11 rule. Rows sharing a body number form a block;
no pairs are compared. Within a block the dominant name key (the most
frequent normalised first name and first surname) stands for the person,
and each row is scored with match weights learned from the data in the
Fellegi-Sunter way: m is the rate at which rows of multi-row blocks agree
with their block's name, u the chance that two random rows share a name.
A name agrees if at most a fifth of its letters are typed otherwise.

Body numbers that differ in one digit are one person if first name and both
surnames are equal. They meet under their number with that digit masked, each
tied to the smallest number there, so again no pairs are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regshift.functions.rut import trim_space
from regshift.operators.graph import NON_PERSON_RUTS, connected_components, star_edges
from regshift.operators.joins import skew_join
from regshift.operators.ordering import top_one
from regshift.session import saved

# Letters folded when comparing names: accented lower-case vowels, ü and ñ.
ACCENTED = "áéíóúüñ"
PLAIN = "aeiouun"
# Check-digit weights cycle 2..7 from the rightmost body digit.
CHECK_WEIGHTS = 6


def rut_parts(text) -> tuple[F.Column, F.Column, F.Column]:
    """(body number, typed check digit or NULL, form) of a RUT text."""
    t = trim_space(text)
    compact = F.regexp_replace(t, r"\.", "")
    hyphen = compact.rlike("^[0-9]+-[0-9Kk]$")
    body_text = F.when(hyphen, F.substring_index(compact, "-", 1)).when(compact.rlike("^[0-9]+$"), compact)
    body = body_text.try_cast("long")
    digit = F.when(hyphen, F.upper(F.substring_index(compact, "-", -1)))
    form = (
        F.when(text.isNull(), F.lit("null"))
        .when(t == "", F.lit("empty"))
        .when(t.contains("."), F.lit("dotted"))
        .when(hyphen, F.lit("hyphen"))
        .when(t != text, F.lit("spaced"))
        .when(t.rlike("^0[0-9]+$"), F.lit("leading_zero"))
        .when(t.rlike("^[0-9]+$"), F.lit("plain"))
        .otherwise(F.lit("other"))
    )
    return body, digit, form


def check_digit(body: F.Column) -> F.Column:
    """Modulo-11 check digit ('0'-'9' or 'K') of a body number."""
    rev = F.reverse(body.cast("string"))
    total = F.aggregate(
        F.sequence(F.lit(0), F.length(rev) - 1),
        F.lit(0).cast("long"),
        lambda acc, i: acc + F.substring(rev, i + 1, 1).cast("long") * (F.pmod(i, F.lit(CHECK_WEIGHTS)) + 2),
    )
    value = F.lit(11) - F.pmod(total, F.lit(11))
    return F.when(value == 11, F.lit("0")).when(value == 10, F.lit("K")).otherwise(value.cast("string"))


def folded(name) -> F.Column:
    """A name in lower case without accents or stray spaces."""
    return F.trim(F.regexp_replace(F.translate(F.lower(name), ACCENTED, PLAIN), r"\s+", " "))


def name_key(*names) -> F.Column:
    return F.concat_ws("|", *[folded(name) for name in names])


def mistyped_numbers(people: DataFrame) -> DataFrame:
    """(person_key, person_id) of numbers tied to another by one mistyped digit.

    ``people`` has person_key and full_name; ``person_id`` is the smallest number of the person.
    """
    digits = F.col("person_key").cast("string")
    masked = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.concat_ws(
        "|", F.overlay(digits, F.lit("_"), i), F.col("full_name")))
    groups = people.select(F.explode(masked).alias("group"), F.col("person_key").alias("person")).distinct()
    shared = groups.groupBy("group").agg(F.min("person").alias("lo"), F.max("person").alias("hi")).where("lo != hi").select("group")
    ties = saved(groups.join(shared, "group", "left_semi"))
    return connected_components(star_edges(ties)).select(F.col("node").alias("person_key"), F.col("label").alias("person_id"))


def link_records(usuario: DataFrame) -> DataFrame:
    """Per legacy user row: its person key, RUT form, check-digit result,
    name agreement with the person, learned match weight, ``linked`` and the
    ``person_id`` that mistyped numbers share. Numbers that stand for no
    person, such as 0 and 22222222, have no key and link nothing."""
    body, digit, form = rut_parts(F.col("rut"))
    body = F.when(~body.isin(*NON_PERSON_RUTS), body)
    rows = usuario.select(
        "rut", "nom1", "apep", "fecha_ini", "id_tipo_us",
        body.alias("person_key"), digit.alias("typed_digit"), form.alias("rut_form"),
        name_key(F.col("nom1"), F.col("apep")).alias("name_key"),
        # Only whole names tell people of similar numbers apart.
        F.when((folded(F.col("nom1")) != "") & (folded(F.col("apep")) != "") & (folded(F.col("apem")) != ""),
               name_key(F.col("nom1"), F.col("apep"), F.col("apem"))).alias("full_name"),
    ).withColumn(
        "check_ok", F.when(F.col("typed_digit").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("typed_digit") == check_digit(F.col("person_key")))
    )
    keyed = rows.where(F.col("person_key").isNotNull())
    name_counts = keyed.groupBy("person_key", "name_key").agg(F.count("*").alias("n"))
    dominant = top_one(name_counts, ["person_key"], [-F.col("n"), "name_key"], ["name_key"]) \
        .withColumnRenamed("name_key", "person_name")
    blocks = keyed.groupBy("person_key").agg(F.count("*").alias("n_rows"),
                                             F.count_distinct("rut").alias("n_forms"))
    # Both are one row per person key, over the same keys; rows meet them in
    # one join, salted in case one key holds a large share of all rows.
    ids = mistyped_numbers(keyed.where(F.col("full_name").isNotNull()).select("person_key", "full_name").distinct())
    per_person = dominant.join(blocks, "person_key").join(ids, "person_key", "left") \
        .withColumn("person_id", F.coalesce("person_id", "person_key"))
    scored = skew_join(rows, per_person, "person_key", "left").withColumn(
        "name_agrees", F.levenshtein("name_key", "person_name") * 5 <= F.length("person_name"))
    m, u = _learn(scored, name_counts)
    agree_w, disagree_w = math.log2(m / u), math.log2((1 - m) / (1 - u))
    weight = F.when(F.col("name_agrees"), F.lit(agree_w)).otherwise(F.lit(disagree_w)) + \
        F.when(F.col("check_ok"), F.lit(1.0)).when(~F.col("check_ok"), F.lit(-1.0)).otherwise(F.lit(0.0))
    return scored.select(
        "rut", "nom1", "apep", "fecha_ini", "id_tipo_us", "person_key", "rut_form", "check_ok",
        "name_agrees", "n_rows", "n_forms", weight.alias("match_weight"),
        (F.col("person_key").isNotNull() & (weight > 0)).alias("linked"), "person_id",
    )


def _learn(scored: DataFrame, name_counts: DataFrame) -> tuple[float, float]:
    """m and u probabilities of name agreement, from two aggregates."""
    m_row = scored.where(F.col("n_rows") > 1).agg(
        F.avg(F.col("name_agrees").cast("double"))).first()[0]
    per_name = name_counts.groupBy("name_key").agg(F.sum("n").alias("c"))
    u_row = per_name.agg(F.sum(F.pow("c", F.lit(2))), F.sum(F.col("c").cast("double"))).first()
    u = (u_row[0] / (u_row[1] ** 2)) if u_row and u_row[1] else 0.5
    m = m_row if m_row is not None else 0.9
    eps = 1e-6
    return min(max(m, eps), 1 - eps), min(max(u, eps), 1 - eps)
