"""Secret scanning: candidate strings, and a random forest that drops false positives.

Candidates are any long run of key-like characters with a digit, any value
assigned to a name such as ``token``, and the password in ``user:password@host``.
The forest judges them by their length, their changes between letters and
digits, how much of them dictionary words cover, the path of the document, and
the words beside them. It is trained on labelled findings. Without a labelled
table, clear cases label themselves: a quoted or key-like value assigned to a
credential name and a password before a host are secrets; placeholders,
numbers, addresses and links are not.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.staging import stage

KEY_CHARS = r"[A-Za-z0-9+/=_\-]"
CREDENTIAL = r"(?i:token|secret|password|passwd|pwd|api.?key|access.?key|private.?key|credential)s?"
ASSIGNMENT = rf"""{CREDENTIAL}["'`]?\s{{0,16}}[:=]{{1,3}}>?\s{{0,16}}"""
# The first look back is cheap and spares most words of a text the second.
ASSIGNED_VALUE = rf"""(?<=[:=>\s"'`])(?<=[:=]>?\s{{0,16}}["'`]?)(?<={ASSIGNMENT}["'`]?)(?:{
    "|".join(rf"(?<={q})(?:[^{q}\r\n]*\\{q}){{0,99}}[^{q}\r\n]+(?={q})" for q in "\"'`")
}|[^\s"'`]*[^\s"'`,;:=>()\[\]{{}}])"""
# Only the first colon after a blank or slash ends a user name, so that a long text without
# blanks is searched once. ``mailto:name@host`` and its like hold an address, not a password.
LOGIN = r"(?<=[^\s:@]:)(?<=(?:^|[\s/@])[^\s:/@]{0,255}:)(?<!(?i:mailto|mail|sip|sips|xmpp|acct|from|to|cc):)"
LOGIN_PASSWORD = rf"{LOGIN}[^\s/@]+(?=@[A-Za-z0-9\[])"
# A run that holds an assignment to a credential name is left to the value after it.
KEY_RUN = rf"(?<!{KEY_CHARS})(?=[A-Za-z+/=_\-]*[0-9])(?!{KEY_CHARS}*{CREDENTIAL}=){KEY_CHARS}{{16,}}"
CANDIDATE = f"{LOGIN_PASSWORD}|{ASSIGNED_VALUE}|{KEY_RUN}"
PLACEHOLDER = r"(?i)^(none|null|nil|true|false|undefined|x+|\*+|\.+|<.*>|\$.*|%.*|\{.*|your\b.*|your_.*)$"
ADDRESS_BEFORE = r"(@|://)[^\s]*$"
ADDRESS_AFTER = r"^[^\s]*@"
CONTEXT_CHARS = 64
MASK = "[SECRET]"
#: At most this many labelled findings of each kind train the forest, drawn by hash.
MAX_TRAINING = 10_000
TREES = 20
TREE_DEPTH = 6
FEATURES = ["length", "changes", "case_changes", "digits", "variety", "dictionary", "path_rate", "word_rate", "quoted"]


def candidates(df: DataFrame, path: Column) -> DataFrame:
    """Every candidate of ``df`` (``doc_id``, ``text``) with its place and neighbours."""
    found = df.where(F.col("text").rlike(CANDIDATE)).select(
        "doc_id",
        path.cast("string").alias("path"),
        F.split("text", CANDIDATE, -1).alias("between"),
        F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("values"),
    )
    lengths = F.zip_with("between", "values", lambda a, b: F.length(a) + F.coalesce(F.length(b), F.lit(0)))
    rows = found.withColumn("lengths", lengths).select("*", F.posexplode("values").alias("i", "value"))
    starts = F.aggregate(F.slice("lengths", F.lit(1), F.col("i")), F.lit(0), lambda a, b: a + b) + F.length(F.get("between", "i"))
    return rows.select(
        "doc_id",
        "path",
        "value",
        starts.cast("long").alias("start"),
        F.right(F.get("between", "i"), F.lit(CONTEXT_CHARS)).alias("before"),
        F.left(F.get("between", F.col("i") + 1), F.lit(CONTEXT_CHARS)).alias("after"),
    )


def self_evident() -> Column:
    """1 for findings that are clearly secrets, 0 for clear false positives, else null."""
    before, after, value = F.col("before"), F.col("after"), F.col("value")
    address = before.rlike(ADDRESS_BEFORE) | after.rlike(ADDRESS_AFTER)
    clear = before.rlike("""["'`]$""") | value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    assigned = before.rlike(rf"""{ASSIGNMENT}["'`]?$""")
    return (
        F.when(before.rlike(f"{LOGIN}$") & after.startswith("@"), 1)
        .when(assigned & value.rlike(PLACEHOLDER), 0)
        .when(assigned, F.when(clear, 1))
        .when(address | value.rlike("^[0-9]+$"), 0)
    )


def describe(findings: DataFrame) -> DataFrame:
    """Add the features of ``findings``, which carry ``id`` and ``label`` (1, 0 or null)."""
    value, size = F.col("value"), F.length("value")
    word = F.lower(F.regexp_extract("before", r"([\p{L}_]+)[^\p{L}]*$", 1))
    plain = findings.select(
        "*",
        word.alias("word"),
        size.cast("double").alias("length"),
        (F.regexp_count(value, F.lit("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])")) / size).alias("changes"),
        (F.regexp_count(value, F.lit("[a-z](?=[A-Z])|[A-Z](?=[a-z])")) / size).alias("case_changes"),
        (F.regexp_count(value, F.lit("[0-9]")) / size).alias("digits"),
        (F.size(F.array_distinct(F.split(value, ""))) / size).alias("variety"),
        F.col("before").rlike("""["'`]$""").cast("double").alias("quoted"),
    )
    texts = findings.select(F.explode(F.split(F.lower(F.concat_ws(" ", "before", "after")), r"[^\p{L}]+")).alias("part"))
    dictionary = texts.where(F.length("part") >= 3).groupBy("part").count().where("count > 1").select("part")
    parts = findings.select("id", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), F.lit(0))).alias("part"))
    covered = parts.join(dictionary, "part").groupBy("id").agg(F.sum(F.length("part")).alias("covered"))
    # The prior of one finding of each kind keeps rare paths and words near 0.5.
    smoothed = (F.coalesce(F.sum("label"), F.lit(0)) + 1) / (F.count("label") + 2)
    paths = plain.groupBy("path").agg(smoothed.alias("path_rate")).withColumnRenamed("path", "_path")
    words = plain.groupBy("word").agg(smoothed.alias("word_rate")).withColumnRenamed("word", "_word")
    return (
        plain.join(covered, "id", "left")
        .join(paths, F.col("path").eqNullSafe(F.col("_path")), "left")
        .join(words, F.col("word") == F.col("_word"), "left")
        .withColumn("dictionary", F.coalesce("covered", F.lit(0)) / F.col("length"))
        .drop("_path", "_word", "covered")
    )


def scan(df: DataFrame, path: Column | None = None, labels: DataFrame | None = None) -> DataFrame:
    """Findings in the texts of ``df`` (``doc_id``, ``text``) with the forest's verdict.

    ``path`` tells where a document comes from. ``labels`` may give labelled
    findings (``value``, ``label``: 1 for a secret); otherwise clear cases
    serve. Returns ``doc_id``, ``start`` (code points before it), ``length``,
    ``value`` and ``is_secret``. A labelled finding keeps its label; the forest
    decides on all others. Null and empty texts have no findings, an
    empty table gives no rows, and repeated rows repeat their findings. If all
    labels agree, unlabelled findings take the same label; if there are none,
    every finding counts as a secret.
    """
    found = candidates(df, F.lit(None) if path is None else path).withColumn("id", F.monotonically_increasing_id())
    if labels is None:
        found = found.withColumn("label", self_evident())
    else:
        known = labels.groupBy("value").agg(F.max("label").cast("int").alias("label"))
        found = found.join(known, "value", "left")
    described = stage(describe(stage(found, "secret-findings")), "secret-features")
    kinds = {r.label: r.n for r in described.where("label is not null").groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(kinds) < 2:
        verdict = described.withColumn("prediction", F.coalesce("label", F.lit(next(iter(kinds), 1))).cast("double"))
    else:
        draw = F.pmod(F.xxhash64("doc_id", "start"), F.lit(1 << 30)) / float(1 << 30)
        share = F.when(F.col("label") == 1, MAX_TRAINING / kinds[1]).otherwise(MAX_TRAINING / kinds[0])
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        sample = vectors.transform(described.where(F.col("label").isNotNull() & (draw < share)))
        forest = RandomForestClassifier(labelCol="label", numTrees=TREES, maxDepth=TREE_DEPTH, seed=5)
        verdict = forest.fit(sample.select("label", "features")).transform(vectors.transform(described))
    return verdict.select("doc_id", "start", F.col("length").cast("long").alias("length"), "value", (F.coalesce("label", "prediction") == 1).alias("is_secret"))


def mask(df: DataFrame, findings: DataFrame) -> DataFrame:
    """``df`` with every secret of ``findings`` replaced by a mask in ``text``.

    Null texts stay null, documents without findings stay as they are, and repeated
    rows are masked alike. Other columns may have any names.
    """
    secrets = findings.where("is_secret").groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("value").alias("_secrets"))
    between, values = F.split("text", CANDIDATE, -1), F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))
    shown = F.transform(values, lambda v: F.when(F.array_contains(secrets["_secrets"], v), F.lit(MASK)).otherwise(v))
    pieces = F.zip_with(between, shown, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    masked = F.when(secrets["_secrets"].isNull(), df["text"]).otherwise(F.array_join(pieces, ""))
    joined = df.join(secrets, df["doc_id"] == secrets["_doc"], "left")
    return joined.select(*(masked.alias(c) if c == "text" else df[c] for c in df.columns))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all documents; the source of a document is its path.

    Values are returned as digests, so the result can be shared.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return scan(documents, F.col("source")).select("doc_id", "start", "length", F.sha2("value", 256).alias("value_sha256"), "is_secret")
