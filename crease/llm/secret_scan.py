"""Secret scan: find credential-like strings, and drop false alarms with a random forest.

Everything runs as DataFrame operations and Spark ML, without Python in the tasks.
"""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.tables import packed, stored
from crease.llm.text_stats import with_words

CANDIDATE = "[A-Za-z0-9+/_-]{16,}={0,2}"
NAMED = "(?i)(passw(or)?d|passwd|secret|token|api[_-]?key|access[_-]?key|credential)"
# A name, an assignment and an opening quote; then the value: up to the closing quote, or else to the next blank.
ASSIGNED = NAMED.replace("(?i)", "").replace("(", "(?:") + "[\\w.\\[\\]-]*[\"'`)]*\\s*[:=]+>?\\s*[\"'`]?"
ASSIGNED_VALUE = "(?<=\")[^\"\n]+(?=\")|(?<=')[^'\n]+(?=')|(?<=`)[^`\n]+(?=`)|[^\\s\"'`]\\S*"
KEY_FORMATS = "^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36,}$|^xox[abprs]-[A-Za-z0-9-]{10,}$|^sk_live_[A-Za-z0-9]{16,}$"
MASK = "[SECRET]"
FEATURES = (
    "length", "digit_share", "capital_share", "transitions", "dictionary_coverage", "in_path", "named_before", "named_inside", "quoted",
)


def common_words(docs: DataFrame, limit: int = 300) -> list[str]:
    """The short words that occur in the most documents: the dictionary behind ``dictionary_coverage``."""
    words = F.array_distinct(F.filter("words", lambda w: w.rlike("^[a-z]{3,6}$")))
    counted = with_words(packed(docs)).select(F.explode(words).alias("word")).groupBy("word").count()
    return sorted(r["word"] for r in counted.orderBy(F.desc("count"), "word").limit(limit).collect())


def assigned_values(text: Column) -> Column:
    """(position, last, value) of every value, of any length and characters, that is assigned to a credential's name.

    position and last are the indexes of the value's first and last word.
    """
    found = f"(?is)\\G(.*?{ASSIGNED})({ASSIGNED_VALUE})"  # from match to match, so that the rest of a text is read once
    leads, values = (F.regexp_extract_all(text, F.lit(found), F.lit(i)) for i in (1, 2))

    def ends(before, text):
        """Words that end in ``text``, the last character before it included."""
        last = F.lit("") if before is None else F.coalesce(F.right(before, F.lit(1)), F.lit(""))
        return F.regexp_count(F.concat(last, text), F.lit("\\S\\s"))

    def placed_values(pairs):
        """Words are counted once a piece of text and summed up from the start, so long texts take linear time."""
        steps = F.transform(pairs, lambda pair, i: F.struct(
            ends(F.get(pairs, i - 1)["value"], pair["lead"]).alias("lead"), ends(pair["lead"], pair["value"]).alias("value")
        ))
        sums = F.aggregate(steps, F.array().cast("array<int>"), lambda done, step: F.array_append(
            done, F.coalesce(F.get(done, F.size(done) - 1), F.lit(0)) + step["lead"] + step["value"]
        ))
        return F.transform(F.arrays_zip(pairs.alias("pair"), steps.alias("step"), sums.alias("sum")), lambda x: F.struct(
            (x["sum"] - x["step"]["value"]).alias("position"),
            (x["sum"] - x["step"]["value"] + ends(None, x["pair"]["value"])).alias("last"), x["pair"]["value"].alias("value"),
        ))

    none = F.array().cast("array<struct<position:int,last:int,value:string>>")
    # In an array of one, the pairs are extracted once and not again for each of them.
    once = F.array(F.arrays_zip(leads.alias("lead"), values.alias("value")))
    placed = F.flatten(F.transform(once, placed_values))
    return F.when(text.rlike(f"(?i){ASSIGNED}"), placed).otherwise(none)


def candidates(docs: DataFrame, dictionary: list[str]) -> DataFrame:
    """doc_id, position (index of the word), value and FEATURES of every string that might be a secret.

    These are long runs of the characters that keys consist of, and whatever
    is assigned to a credential's name.  Null and empty texts have none;
    repeated strings are one row each.
    """
    spots = F.filter(
        F.transform("words", lambda w, i: F.when(F.length(w) >= 16, F.struct(i.alias("position"), w.alias("word")))),
        lambda x: x["word"].rlike(CANDIDATE),
    )
    runs = F.flatten(F.transform(spots, lambda x: F.transform(
        F.regexp_extract_all(x["word"], F.lit(f"({CANDIDATE})")), lambda v: F.struct(x["position"].alias("position"), x["position"].alias("last"), v.alias("value"))
    )))
    found = with_words(packed(docs)).select(F.col("row.doc_id").alias("doc_id"), "words", runs.alias("runs"), assigned_values(F.col("text")).alias("assigned"))
    others = F.filter("runs", lambda r: ~F.exists("assigned", lambda x: r["position"].between(x["position"], x["last"]) & F.contains(x["value"], r["value"])))
    found = found.select("doc_id", "words", F.explode(F.concat("assigned", others)).alias("spot"))
    at = F.col("spot.position")
    found = found.select(
        "doc_id", at.alias("position"), F.get("words", at).alias("word"),
        F.concat_ws(" ", F.get("words", at - 2), F.get("words", at - 1)).alias("before"), "spot.value",
    )
    size = F.length("value")
    # A position where lower case, upper case, digits and signs meet.
    meets = "(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"
    known = F.regexp_replace(F.lower("value"), "|".join(sorted(dictionary, key=lambda w: (-len(w), w))), "") if dictionary else F.col("value")
    number = {
        "length": size,
        "digit_share": F.regexp_count("value", F.lit("[0-9]")) / size,
        "capital_share": F.regexp_count("value", F.lit("[A-Z]")) / size,
        "transitions": F.regexp_count("value", F.lit(meets)) / size,
        "dictionary_coverage": 1 - F.length(known) / size,
        "in_path": F.col("word").rlike("://|^[./~]|[a-z]/[a-z]|@").cast("int"),
        "named_before": F.col("before").rlike(NAMED).cast("int"),
        "named_inside": F.col("word").rlike(NAMED).cast("int"),
        "quoted": F.col("word").rlike("[\"'`]").cast("int"),
    }
    return found.select("doc_id", "position", "value", *[c.cast("double").alias(k) for k, c in number.items()])


def settled_label() -> Column:
    """1 or 0 for findings whose form settles the question, else null.

    1: the format of a known kind of key, or a mixed string under a
    credential's name.  0: letters alone or a small number; without such a
    name also digits alone (card and phone numbers), or a part of a path or
    address.  Other short values and those with brackets, as in code, are open.
    """
    mixed = F.col("value").rlike(f"^{CANDIDATE}$|^(?=.*[A-Za-z])(?=.*[0-9])[^\\s()<>\\[\\]{{}}]{{6,}}$")
    named = (F.col("named_before") + F.col("named_inside")) > 0
    return (
        F.when(F.col("value").rlike(KEY_FORMATS) | (named & mixed & (F.col("digit_share") > 0.1)), 1)
        .when(F.col("value").rlike("^[A-Za-z/_-]+$|^[0-9.,]{1,5}$") | (F.col("value").rlike("^[0-9-]+$") & ~named) | ((F.col("in_path") == 1) & ~named), 0)
    )


def judge(findings: DataFrame, labelled: DataFrame, max_labelled: int = 20_000, trees: int = 30) -> DataFrame:
    """Add ``probability`` and ``secret`` to findings, by a forest fitted on ``labelled`` (FEATURES and label).

    At most ``max_labelled`` findings of each label are learned from.  When
    the labels are all alike, every finding gets that label.
    """
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    known = labelled.select(*FEATURES, F.col("label").cast("double").alias("label")).dropna()
    order = F.xxhash64(*FEATURES)
    sample = known.filter("label = 1").orderBy(order).limit(max_labelled).unionByName(
        known.filter("label = 0").orderBy(order).limit(max_labelled)
    ).persist()
    kinds = sorted(r["label"] for r in sample.select("label").distinct().collect())
    if len(kinds) < 2:
        scored = findings.withColumn("probability", F.lit(kinds[0] if kinds else 0.0))
    else:
        forest = RandomForestClassifier(numTrees=trees, maxDepth=6, seed=7, featureSubsetStrategy="sqrt").fit(vector.transform(sample))
        scored = forest.transform(vector.transform(findings)).withColumn("probability", vector_to_array("probability")[1])
        scored = scored.select(*findings.columns, "probability")
    sample.unpersist()
    return scored.withColumn("secret", F.col("probability") >= 0.5)


def scan(docs: DataFrame) -> DataFrame:
    """Every candidate of ``docs`` with its probability of being a secret.

    The forest learns from the findings whose form settles the question and
    carries over to the rest.
    """
    found = stored(candidates(docs, common_words(docs)), "secret-candidates")
    return judge(found, found.withColumn("label", settled_label()))


def _masked(text: Column, secret: Column) -> Column:
    """text without the secret; one that may also be an ordinary word goes only where a credential's name precedes it."""
    literal = F.concat(F.lit("\\Q"), F.replace(secret, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    named = F.regexp_replace(text, F.concat(F.lit(f"((?i:{ASSIGNED}))"), literal), F.lit(f"$1{MASK}"))
    return F.when(secret.rlike(f"^{CANDIDATE}$"), F.replace(text, secret, F.lit(MASK))).otherwise(named)


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mask, the longest first; all rows and columns stay."""
    secrets = F.sort_array(F.collect_set(F.struct(F.length("value").alias("size"), "value")), False)
    found = scan(docs).filter("secret").groupBy(F.col("doc_id").alias("_scanned")).agg(secrets.alias("_secrets"))
    masked = F.aggregate("_secrets", F.col("text"), lambda text, s: _masked(text, s["value"]))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), "doc_id", "text")
    joined = rows.join(found, F.col("doc_id").eqNullSafe(F.col("_scanned")), "left").withColumn(
        "_text", F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(masked)
    )
    return joined.select(*[(F.col("_text") if c == "text" else F.col("_row")[c]).alias(c) for c in docs.columns])
