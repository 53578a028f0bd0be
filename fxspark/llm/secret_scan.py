"""Secrets in texts: known forms, and strings that pass for random.

Known forms are found by pattern. Every other long string of letters, digits
and the signs of base64 is given the smallest encoding that it fits, and a
battery of tests asks whether its characters could be drawn at random from that
alphabet: a chi-squared test of uniformity, a runs test around the alphabet's
middle, and the correlation of neighbouring characters. A string that mixes the
signs of both forms of base64, as paths do, is cut at the signs of either form,
and the parts are tested.

The three p-values are combined into one. For random strings it is uniform
between 0 and 1, for ordinary ones it is close to 0. Among strings of one
encoding and one length class, the density in the upper half therefore tells
how many random strings to expect above any threshold, and what is found beyond
that number is ordinary. The threshold of each class is the lowest one at which
the estimated share of ordinary strings stays within the accepted rate. Where few
strings are random, that share cannot be estimated: room is then left for
``FEWEST`` random strings, none of them below ``LEAST_P``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.llm.spans import find_all
from fxspark.llm.tables import keep, read_table

ASSIGN = r"""(?i)(?=[apst])(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
#: Parts of a candidate that fit one form of base64.
PARTS = (r"[A-Za-z0-9+/]{20,}", r"[A-Za-z0-9_-]{20,}")
KINDS = ("assign", "access", "hex", "random")

#: Encodings from the smallest alphabet to the largest.
ALPHABETS = {
    "decimal": "0123456789",
    "hex": "0123456789abcdef",
    "upper hex": "0123456789ABCDEF",
    "lower": "abcdefghijklmnopqrstuvwxyz",
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "lower base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base62": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
LEVELS = 50
ACCEPTED = 0.05
FEWEST, LEAST_P = 2, 0.06


def encoding(value: Column) -> Column:
    """The first encoding whose alphabet holds all characters; null if none does."""
    fits = [F.when(F.translate(value, letters, "") == "", F.lit(name)) for name, letters in ALPHABETS.items()]
    return F.coalesce(*fits)


def fitting(found: Column) -> Column:
    """The found strings, with those that fit no encoding replaced by their parts that do."""

    def parts(o: Column) -> Column:
        every = F.concat(*(find_all(o["value"], pattern) for pattern in PARTS))
        moved = F.transform(
            every, lambda x: F.struct((o["start"] + x["start"]).alias("start"), (o["start"] + x["end"]).alias("end"), x["value"].alias("value"))
        )
        return F.when(encoding(o["value"]).isNotNull(), F.array(o)).otherwise(F.array_distinct(moved))

    return F.flatten(F.transform(found, parts))


def merged(spans: Column) -> Column:
    """Spans of start and end in order, overlapping ones as one."""
    none = F.expr("cast(array() as array<struct<start: int, end: int>>)")

    def step(done: Column, x: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        both = F.struct(last["start"].alias("start"), F.greatest(last["end"], x["end"]).alias("end"))
        joined = F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(both))
        return F.when(x["start"] < last["end"], joined).otherwise(F.concat(done, F.array(x)))

    return F.aggregate(F.array_sort(spans), none, step)


def above(z: Column) -> Column:
    """Upper tail of the normal distribution, within 0.0002."""
    z = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def randomness(strings: DataFrame) -> DataFrame:
    """Add ``p`` to rows with ``value`` and ``encoding``: how well random characters explain it."""
    letters = F.create_map(*(F.lit(x) for pair in ALPHABETS.items() for x in pair))[F.col("encoding")]
    codes = strings.withColumns({"_letters": letters, "_n": F.length("value").cast("double")}).withColumn(
        "_codes", F.transform(F.split("value", ""), lambda c: F.instr(F.col("_letters"), c) - 1)
    )
    m, n = F.length("_letters").cast("double"), F.col("_n")
    zero = F.lit(0.0)

    def total(values: Column) -> Column:
        return F.aggregate(values, zero, lambda a, x: a + x)

    # Chi-squared of the characters' counts: pairs of equal characters give the squares.
    squares = total(
        F.transform(
            F.array_distinct("_codes"),
            lambda c: F.pow(F.size(F.filter("_codes", lambda x: x == c)).cast("double"), F.lit(2.0)),
        )
    )
    free = m - 1
    chi = F.greatest(squares * m / n - n, F.lit(1e-9))
    uniform = above((F.pow(chi / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free)))

    high = F.transform("_codes", lambda c: (c * 2 >= F.length("_letters")).cast("int"))
    upper = total(F.transform(high, lambda x: x.cast("double")))
    pairs = F.arrays_zip(
        F.slice("_codes", F.lit(1), F.size("_codes") - 1).alias("a"),
        F.slice("_codes", F.lit(2), F.size("_codes") - 1).alias("b"),
    )
    half = F.length("_letters")
    turns = total(F.transform(pairs, lambda x: ((x["a"] * 2 >= half) != (x["b"] * 2 >= half)).cast("double")))
    both = 2 * upper * (n - upper)
    expected, spread = both / n, F.sqrt(F.greatest(both * (both - n) / (n * n * (n - 1)), F.lit(1e-9)))
    runs = F.when(both == 0, zero).otherwise(2 * above(F.abs(turns - expected) / spread))

    middle = (m - 1) / 2
    product = total(F.transform(pairs, lambda x: (x["a"] - middle) * (x["b"] - middle)))
    serial = 2 * above(F.abs(product) / (F.sqrt(n - 1) * (m * m - 1) / 12))

    # Fisher's sum of logarithms has a chi-squared distribution with six degrees of freedom.
    log = -sum((F.log(F.greatest(p, F.lit(1e-12))) for p in (uniform, runs, serial)), F.lit(0.0))
    combined = F.exp(-log) * (1 + log + log * log / 2)
    return codes.withColumn("p", combined).drop("_letters", "_n", "_codes")


def length_class(value: Column) -> Column:
    """Classes that double in length, from 0."""
    return F.floor(F.log2(F.length(value) / 20)).cast("int")


def thresholds(tested: DataFrame, accepted: float = ACCEPTED) -> dict[tuple[str, int], float]:
    """The least p of each encoding and length class that counts as random.

    Collects at most ``LEVELS`` rows for each class. Copies of a string count once,
    so that a secret in many documents does not look like many ordinary strings.
    """
    level = F.least(F.lit(LEVELS - 1), F.floor(F.col("p") * LEVELS)).cast("int").alias("level")
    strings = tested.select("encoding", "length_class", "value", level).distinct()
    counts: dict[tuple[str, int], list[int]] = {}
    for row in strings.groupBy("encoding", "length_class", "level").agg(F.count("*").alias("n")).collect():
        counts.setdefault((row.encoding, row.length_class), [0] * LEVELS)[row.level] = row.n
    found = {}
    for key, by_level in counts.items():
        density = max(FEWEST / LEVELS, sum(by_level[LEVELS // 2 :]) / (LEVELS - LEVELS // 2))
        few = density * LEVELS * accepted < 1
        for level in range(round(LEAST_P * LEVELS) if few else 0, LEVELS):
            seen = sum(by_level[level:])
            if seen - density * (LEVELS - level) <= accepted * seen:
                found[key] = level / LEVELS
                break
    return found


def find_secrets(docs: DataFrame, key: str = "doc_id", accepted: float = ACCEPTED) -> DataFrame:
    """All secrets of every text: an array ``secrets`` of kind, start and end.

    Positions are code points, ends exclusive. Kinds are ``assign`` (a value of
    8 or more characters given to a password, secret, token or key), ``access``,
    ``hex`` and ``random``; spans of different kinds may overlap, but a random
    one never touches another. Null and empty texts have none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    assigned = F.filter(find_all(text, ASSIGN, 1), lambda x: F.length(x["value"]) >= 8)

    def of_kind(kind: int, spans: Column) -> Column:
        return F.transform(spans, lambda x: F.struct(F.lit(kind).alias("kind"), x["start"], x["end"]))

    known = docs.select(
        F.col(key),
        F.concat(of_kind(0, assigned), of_kind(1, find_all(text, ACCESS)), of_kind(2, find_all(text, HEX))).alias("known"),
        find_all(text, CANDIDATE).alias("others"),
    )
    free = F.filter(
        "others",
        lambda o: ~F.exists("known", lambda k: (k["start"] < o["end"]) & (o["start"] < k["end"])),
    )
    known = keep(known.withColumn("others", free).withColumn("row", F.monotonically_increasing_id()), "secret-spans")
    tested = keep(
        randomness(
            known.select("row", F.explode(fitting(F.col("others"))).alias("o"))
            .select("row", "o.*", encoding(F.col("o.value")).alias("encoding"))
            .where("encoding is not null")
        ).withColumn("length_class", length_class(F.col("value"))),
        "tested-strings",
    )
    random = F.lit(False)
    for (name, size), least in thresholds(tested, accepted).items():
        random |= (F.col("encoding") == name) & (F.col("length_class") == size) & (F.col("p") >= least)
    more = (
        tested.where(random)
        .groupBy("row")
        .agg(of_kind(3, merged(F.collect_list(F.struct("start", "end")))).alias("more"))
    )
    every = F.concat("known", F.coalesce("more", F.expr("cast(array() as array<struct<kind: int, start: int, end: int>>)")))
    ordered = F.array_sort(F.transform(every, lambda x: F.struct(x["start"], x["kind"], x["end"])))
    names = F.array(*map(F.lit, KINDS))
    return known.join(more, "row", "left").select(
        key,
        F.transform(ordered, lambda x: F.struct(names[x["kind"]].alias("kind"), x["start"], x["end"])).alias("secrets"),
    )


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the known forms and all spans of every document."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda x: x["kind"] != "random")
    return find_secrets(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *map(count, KINDS[:3]),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
