"""Personal data replaced by surrogates of the same kind.

A surrogate keeps what makes a value readable as its kind: the layout, case and
script, vowels and consonants, a number's country code, a card's checksum
state, an address's top-level domain, and the last letter of a name, which often
marks its gender.

Names are found by the title before them or because they are common ones; a word
after a name belongs to it only if it is itself a known name or a title stands
before both. Every part of a name found in a document is then replaced
wherever it stands there, and has one surrogate with and without title, given or
family name.

A value is first scrambled: each character moves along its alphabet by a keyed
amount that depends on the characters before it, and then by one that depends on
those after it. Then every character moves on by one, and the scrambling is undone.
So no value is its own surrogate, different values get different surrogates, and
one value gets the same surrogate in every document. ``collisions`` checks this over
a whole corpus. Who has the key can find the values again, so keep it apart from
the texts, or use a new one each time.
"""

from __future__ import annotations

import itertools
import secrets
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.llm.person_names import CAPITALISED, FAMILY, GIVEN, OFFICES
from fxspark.llm.spans import replace_all
from fxspark.llm.tables import read_table

#: Session setting with the key of the surrogates, a whole number.
KEY_SETTING = "spark.fxspark.surrogateKey"

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}+(?:-?\p{Lu}\p{Ll}+)*"
TITLES = ("Mr", "Mrs", "Ms", "Miss", "Dr", "Herr", "Frau", "Monsieur", "Madame", "Señora", "Señor", "Г-жа", "Г-н", "Κύριος", "Κυρία")
#: Numbers without a country code: French pairs, German and British area codes, Spanish groups.
NATIONAL = (
    r"(?<![\w.,+/-])(?:0[1-9](?<pair>[ .-]?)\d{2}(?:\k<pair>\d{2}){3}(?!\d)"
    r"|(?!\d{3}-\d\d-\d{4}(?!\d))(?=\(?0(?:[ ()/-]{0,3}\d){7})(?:\(0\d{1,4}\) ?|0\d{2,4}(?: ?[/-] ?| ))\d{2,8}(?:[ -]\d{2,5})*(?!\d)|01[5-7]\d{8,9}(?!\d)"
    r"|(?<!\d )(?:[6-9]\d{2}(?<three>[ -])\d{3}\k<three>\d{3}|[6-9]\d{2}(?: \d{2}){3}|[89]\d \d{3} \d{2} \d{2})(?!\d|[ -]\d{3}))"
)
PATTERNS = {
    "email": r"(?<![\p{L}\p{M}0-9._%+-])[\p{L}\p{M}0-9._%+-]++@[\p{L}\p{M}0-9-]+(?:\.[\p{L}\p{M}0-9-]+)*\.[\p{L}\p{M}]{2,}",
    "ip": rf"(?<![\w.])(?:{OCTET}\.){{3}}{OCTET}(?!\.?\d)",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)"
    r"|(?<![\w(])\(\d{3}\)[ .-]?\d{3}[ .-]\d{4}(?!\d)|(?<![\w.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\d-])"
    rf"|{NATIONAL}",
    "card": r"(?<![\w.-])\d{4}(?<by>[ -]?)\d{4}\k<by>\d{4}\k<by>\d{4}(?:\k<by>\d{1,3})?(?![\w-])",
    "number": r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])",
}
ANY = "|".join(PATTERNS.values())
#: A quick test that all texts with such data pass.
SIGNS = r"@|\d[\d .()/-]{6}"


def _one_of(words: Iterable[str]) -> str:
    """A pattern for any of the words, grouped by first letter to fail early."""
    groups = itertools.groupby(sorted(set(words)), lambda w: w[0])
    return "|".join(f"{first}(?:{'|'.join(w[1:] for w in same)})" for first, same in groups)


TITLE = rf"(?:{'|'.join(TITLES)})\.? "
#: A name ends with its word, or before the s of a genitive.
END = r"(?=s?(?!\p{L}))"
FIRST = rf"(?:{_one_of(GIVEN)})(?:-{NAME})?"
KNOWN = rf"(?:{_one_of({*GIVEN, *FAMILY})})"
#: A place can be named for a person, as San José.
PLACE = r"(?<!\b(?:San|Santa|Santo|Saint|Sankt|St|St\.|Sainte|New|Port|Fort|Lake) )"
SECOND = rf" (?!(?:{_one_of(CAPITALISED)})(?!\p{{L}})){NAME}"
NO_NAME = rf"(?!(?:{_one_of(OFFICES)})(?!\p{{L}}))"
#: German nouns have capitals too, so after a German title and one name the next must itself be known.
TITLED = (
    rf"{TITLE}{NO_NAME}{FIRST}(?:{SECOND}|{END})|(?:Herr|Frau) {NO_NAME}{NAME}(?: {KNOWN}{END})?"
    rf"|(?!Herr|Frau){TITLE}{NO_NAME}{NAME}(?:{SECOND})?"
)
NAMED = rf"(?<!\p{{L}})(?=\p{{Lu}})(?:{TITLED}|{PLACE}(?:{FIRST}(?: {KNOWN})*|(?:{_one_of(FAMILY)})){END})"

#: Characters move within their own row.
ALPHABETS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
    "áéíóúàèìòùâêîôûäëïöüãõåæøœ",
    "çñšžčćńśźżłğşřďťňý",
    "άέήίόύώ",
    "ёіїєў",
)
#: First and last letter of scripts without case, which move among each other.
SCRIPTS = ("一龥", "가힣", "اغ", "في", "את", "अह", "กฮ", "ぁゔ", "ァヴ", "აჰ", "অহ")


def _with(value: Column, make: Callable[[Column], Column]) -> Column:
    """``make(value)`` with the value computed once."""
    return F.transform(F.array(value), make)[0]


def _moved(letter: Column, by: Column) -> Column:
    """The letter moved along its alphabet or script, in its own case; others stay."""
    low, code = F.lower(letter), F.ascii(letter)
    row = F.filter(F.array(*map(F.lit, ALPHABETS)), lambda a: F.instr(a, low) > 0)

    def move(rows: Column) -> Column:
        row = F.get(rows, F.lit(0))
        new = F.substr(row, (F.pmod(F.instr(row, low) - 1 + by, F.length(row)) + 1).cast("int"), F.lit(1))
        other = letter
        for first, last in map(lambda pair: map(ord, pair), SCRIPTS):
            moved = F.hex(F.pmod(code - first + by, F.lit(last - first + 1)) + first)
            other = F.when(code.between(first, last), F.decode(F.unhex(F.lpad(moved, 8, "0")), "UTF-32")).otherwise(other)
        return F.when(row.isNull(), F.when(code > 127, other).otherwise(letter)).when(letter == low, new).otherwise(F.upper(new))

    return _with(row, move)


def _moved_octet(octet: Column, by: Column) -> Column:
    return F.pmod(octet.cast("long") + by, F.lit(256)).cast("string")


def _mapped(symbols: Column, key: Column, move: Callable[[Column, Column], Column] = _moved) -> Column:
    """Symbols scrambled, each moved on by one, and unscrambled."""

    def once(values: Column, seed: Column, back: bool) -> Column:
        """Each symbol moved by an amount that depends on the original ones before it, or moved back."""
        start = F.struct(F.expr("cast(array() as array<string>)").alias("out"), F.xxhash64(seed).alias("state"))

        def step(done: Column, x: Column) -> Column:
            by = F.shiftright(done["state"], 8)

            def add(new: Column) -> Column:
                return F.struct(
                    F.concat(done["out"], F.array(new)).alias("out"), F.xxhash64(done["state"], F.lower(new if back else x)).alias("state")
                )

            return _with(move(x, -by if back else by), add)

        return F.aggregate(values, start, step, lambda done: done["out"])

    scrambled = once(F.reverse(once(symbols, key, False)), -key, False)
    return once(F.reverse(once(F.transform(scrambled, lambda x: move(x, F.lit(1))), -key, True)), key, True)


def _parts(value: Column, kind: Column, key: int) -> Column:
    """The value cut into parts with a key each; parts without one stay as they are.

    Name and domain of an address have keys of their own, so a domain stays the
    same for all its names. Each word of a name is mapped by itself; its last
    letter stays if there are more than two. A card's last digit is left out.
    """

    def part(text: Column, number: int | None) -> Column:
        return F.struct(text.alias("text"), F.lit(None if number is None else key + number).cast("long").alias("key"))

    code = F.regexp_extract(value, r"^(?:\+\d{1,3}(?=[ .(-])|\(?0)", 0)
    words = F.regexp_extract_all(value, F.lit(r"\p{L}+|\P{L}+"), F.lit(0))
    stem = r"^..+(?=.$)|^..?$"
    return (
        F.when(
            kind == "email",
            F.array(
                part(F.substring_index(value, "@", 1), 1),
                part(F.lit("@"), None),
                part(F.regexp_extract(value, r"@(.*)\.", 1), 2),
                part(F.regexp_extract(value, r"\.[^.]+$", 0), None),
            ),
        )
        .when(kind == "phone", F.array(part(code, None), part(F.substr(value, F.length(code) + 1), 3)))
        .when(kind == "card", F.array(part(F.substr(value, F.lit(1), F.length(value) - 1), 4)))
        .when(
            kind == "name",
            F.flatten(
                F.transform(words, lambda w: F.array(part(F.regexp_extract(w, stem, 0), 5), part(F.regexp_replace(w, stem, ""), None)))
            ),
        )
        .otherwise(F.array(part(value, 7)))
    )


def _checksum(digits: Column) -> Column:
    """Luhn sum modulo 10."""
    each = F.transform(
        F.reverse(F.split(digits, "")),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)),
    )
    return F.pmod(F.aggregate(each, F.lit(0), lambda a, x: a + x), F.lit(10))


def _last_digit(card: Column, head: Column) -> Column:
    """The digit after ``head`` that keeps a valid number valid, and an invalid one invalid."""
    rest = _checksum(F.regexp_replace(card, r"\D", "")) - _checksum(F.concat(F.regexp_replace(head, r"\D", ""), F.lit("0")))
    return F.pmod(rest, F.lit(10)).cast("string")


def pattern_for(text: Column) -> Column:
    """The pattern of all personal data in this text, its own names included; null if it has none."""
    names = F.regexp_extract_all(text, F.lit(NAMED), F.lit(0))
    words = F.transform(names, lambda n: F.regexp_extract_all(F.regexp_replace(n, f"^{TITLE}", ""), F.lit(r"[\p{L}'’]+"), F.lit(0)))

    def with_names(words: Column) -> Column:
        word = F.concat(F.lit("(?:"), F.array_join(words, "|"), F.lit(")"))
        own = F.concat(F.lit(rf"{ANY}|(?<!\p{{L}})"), word, F.lit("(?:[ -]"), word, F.lit(f")*{END}"))
        return F.when(F.size(words) > 0, own).when(F.regexp_like(text, F.lit(SIGNS)), F.lit(ANY))

    return _with(F.array_distinct(F.flatten(words)), with_names)


def kind_of(value: Column) -> Column:
    """The kind of a found value; what has no other form is a name."""
    return F.coalesce(*(F.when(F.regexp_like(value, F.lit(f"^(?:{p})$")), F.lit(k)) for k, p in PATTERNS.items()), F.lit("name"))


def surrogate(value: Column, key: int) -> Column:
    """The replacement of a found value."""

    def of_kind(kind: Column) -> Column:
        address = F.array_join(_mapped(F.split(value, r"\."), F.lit(key), _moved_octet), ".")
        parts = F.transform(
            _parts(value, kind, key),
            lambda p: F.when(p["key"].isNull() | (p["text"] == ""), p["text"]).otherwise(F.array_join(_mapped(F.split(p["text"], ""), p["key"]), "")),
        )
        other = _with(
            F.array_join(parts, ""),
            lambda new: F.when(kind == "card", F.concat(new, _last_digit(value, new))).otherwise(new),
        )
        return F.when(kind == "ip", address).otherwise(other)

    # A value in letters of no known script cannot move; it gets a keyed name of its own.
    token = F.concat(F.lit("x"), F.substring(F.sha2(F.concat(F.lit(f"{key}:"), value), 256), 1, 16))
    hidden = F.when(F.contains(value, F.lit("@")), F.concat(token, F.regexp_extract(value, r"@.*", 0))).otherwise(token)
    return _with(_with(kind_of(value), of_kind), lambda new: F.when(new == value, hidden).otherwise(new))


def replace_personal_data(text: Column, key: int) -> Column:
    """The text with surrogates for all personal data; null stays null."""
    return _with(pattern_for(text), lambda p: replace_all(text, p, lambda value: surrogate(value, key), p.isNotNull()))


def collisions(docs: DataFrame, key: int) -> DataFrame:
    """Surrogates that stand for several values, upper and lower case aside."""
    found = _with(pattern_for(F.col("text")), lambda p: F.when(p.isNotNull(), F.regexp_extract_all("text", p, F.lit(0))))
    value = F.explode(found).alias("value")
    return (
        docs.select(value)
        .distinct()
        .select(F.lower("value").alias("value"), F.lower(surrogate(F.col("value"), key)).alias("surrogate"))
        .distinct()
        .groupBy("surrogate")
        .agg(F.count("*").alias("n_values"))
        .where("n_values > 1")
    )


def replace_in_documents(docs: DataFrame, key: int) -> DataFrame:
    """Documents with surrogates in ``text`` and nothing else changed.

    Raises an error if two values of the corpus would get one surrogate.
    """
    if clash := collisions(docs, key).first():
        raise ValueError(f"{clash.n_values} values share one surrogate; choose another key")
    return docs.withColumn("text", replace_personal_data(F.col("text"), key))


def session_key(spark: SparkSession) -> int:
    """The key set for the session, or a new one that nobody keeps."""
    return int(spark.conf.get(KEY_SETTING, None) or secrets.randbits(62))


def anonymous_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text with surrogates, and how many values were replaced."""
    docs = read_table(spark, tables_dir, "documents")
    found = F.coalesce(F.regexp_count("text", pattern_for(F.col("text"))), F.lit(0)).cast("long")
    return replace_in_documents(docs.select("doc_id", "text", found.alias("n_replaced")), session_key(spark))
