"""Judge documents by a table of thresholds, compiled into one projection.

Every measure is an expression of Spark's own functions over the whole text, and
every rule a comparison of measures, so a scan with one projection judges a
corpus of any size without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLANK = r"[\x20\x09-\x0D]"

#: Frequent function words of English, French, German, Spanish, Italian, Portuguese, Dutch, Polish, Swedish and Turkish.
STOP_WORDS = (
    "the of and to in is that it for was on with as be at by this from or an "
    "le la les de des du et en un une que qui dans pour par est sur pas au avec "
    "der die das und den von zu mit sich des auf für ist im dem nicht ein eine als auch "
    "el los las y del se por con una su para al lo como más no es "
    "il di che è gli della non per sono "
    "o os da do em não um uma com "
    "het een van dat niet zijn voor met "
    "i w na z się nie jest do że "
    "och att det som på är av för inte "
    "ve bir bu da için ile çok"
).split()


@dataclass(frozen=True)
class Rule:
    """A document fails when ``measure`` per ``per`` lies outside ``least`` to ``most``.

    ``where`` is a condition on the measures; documents that don't meet it aren't judged by the rule.
    """

    name: str
    measure: str
    per: str
    least: float | None = None
    most: float | None = None
    where: str = "true"

    def failed(self) -> Column:
        ratio = F.col(self.measure) / F.greatest(F.col(self.per), F.lit(1))
        low = ratio < self.least if self.least is not None else F.lit(False)
        high = ratio > self.most if self.most is not None else F.lit(False)
        return F.expr(self.where) & (low | high)


#: Rules that every document has to pass, whatever else it is judged by.
BASE_RULES = (
    Rule("too few words", "n_words", "one", least=50),
    Rule("repeated wording", "n_repeat_words", "n_words", most=0.5),
)
RULES = (
    Rule("word length", "word_chars", "n_words", least=2, most=15),
    Rule("symbols", "n_symbols", "n_words", most=0.1),
    Rule("exclamations", "n_exclamations", "n_words", most=0.2),
    Rule("capitals", "n_capitals", "word_chars", most=0.4),
    # The lists hold words in Latin letters only, so they say nothing about other scripts.
    Rule("stop words", "n_stop_words", "n_words", least=0.02, where="2 * n_other_letters <= word_chars"),
    Rule("repeated lines", "n_dup_lines", "n_lines", most=0.5),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _count_of(pattern: str) -> Column:
    text = F.col("text")
    return (F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))).cast("bigint")


def _repeated_words(words: Column) -> Column:
    """Words inside a run of three that occurs twice or more in the text."""
    runs = F.transform(
        F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>")),
        lambda i: F.struct(
            F.get(words, i).alias("a"), F.get(words, i + 1).alias("b"), F.get(words, i + 2).alias("c"), i.alias("at")
        ),
    )
    # Equal runs stand side by side once sorted.
    same = lambda x, y: F.coalesce((x["a"] == y["a"]) & (x["b"] == y["b"]) & (x["c"] == y["c"]), F.lit(False))
    repeated = _let(
        F.sort_array(runs), lambda s: F.filter(s, lambda x, k: same(x, F.get(s, k - 1)) | same(x, F.get(s, k + 1)))
    )
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
    return F.aggregate(
        F.sort_array(F.transform(repeated, lambda x: x["at"])),
        start,
        lambda seen, at: F.struct(at.alias("last"), (seen["n"] + F.least(F.lit(3), at - seen["last"])).alias("n")),
    )["n"]


def measures(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the measures of each text that rules can use.

    Words lie between white space; a null text is empty.
    """
    stop_words = F.array(*[F.lit(w) for w in dict.fromkeys(STOP_WORDS)])
    # Long words are ruled out by their length, which saves looking them up.
    is_stop_word = lambda x: (F.char_length(x) <= max(map(len, STOP_WORDS))) & F.array_contains(stop_words, F.lower(x))
    of_words = lambda w: F.struct(
        F.size(w).alias("n_words"),
        F.char_length(F.array_join(w, "")).alias("word_chars"),
        F.size(F.filter(w, is_stop_word)).alias("n_stop_words"),
        _repeated_words(w).alias("n_repeat_words"),
    )
    of_lines = lambda lines: F.struct(
        F.size(lines).alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines")
    )
    text = F.col("text")
    words = F.filter(F.split(text, _BLANK + "+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).select(
        "doc_id",
        _let(words, of_words).alias("w"),
        _let(lines, of_lines).alias("l"),
        _count_of(r"[#*$%&|<>]").alias("n_symbols"),
        _count_of(r"!").alias("n_exclamations"),
        _count_of(r"\p{Lu}").alias("n_capitals"),
        _count_of(r"[\p{L}&&[^\x00-\u024F\u1E00-\u1EFF]]").alias("n_other_letters"),
    )
    counts = {name: F.col(f"w.{name}") for name in ("n_words", "word_chars", "n_stop_words", "n_repeat_words")}
    counts |= {name: F.col(f"l.{name}") for name in ("n_lines", "n_dup_lines")}
    counts |= {name: F.col(name) for name in ("n_symbols", "n_exclamations", "n_capitals", "n_other_letters")}
    return measured.select("doc_id", *[c.cast("bigint").alias(name) for name, c in counts.items()])


def judge(documents: DataFrame, rules: Sequence[Rule] = RULES, base: Sequence[Rule] = BASE_RULES) -> DataFrame:
    """``doc_id``, the measures, ``failed`` (names of failed rules), ``base_failed`` and ``kept``.

    One row is returned for each row of ``documents``, null ids included; other
    columns are ignored.  A null or empty text has no words and fails the base
    rules.  Texts mostly in Latin letters need function words of a language listed in
    ``STOP_WORDS``; texts in other scripts don't.
    """
    measured = measures(documents).withColumn("one", F.lit(1))
    names = lambda table: F.array_compact(F.array(*[F.when(r.failed(), F.lit(r.name)) for r in table]))
    return (
        measured.withColumn("failed_base", names(base))
        .withColumn("failed", F.concat("failed_base", names(rules)))
        .withColumn("base_failed", F.size("failed_base") > 0)
        .withColumn("kept", F.size("failed") == 0)
        .drop("one", "failed_base")
    )
