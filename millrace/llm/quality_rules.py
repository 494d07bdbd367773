"""Quality rules: repetition counts, and distance from a language's usual text.

A document's characters fall into classes and its words into the common words of
its language and the rest. Both histograms are compared to those of all
documents of that language by the Jensen-Shannon distance, which is 0 for equal
distributions and 1 for disjoint ones. Shouting, symbol noise, tables and word
lists stand far from the reference; ordinary prose stays near it. Short
documents have noisy histograms, so each comparison asks for a minimum length.

The language is the one whose common words occur most often, so nothing depends
on a label. Documents with none of the words are compared to the language whose
characters are nearest, so lists of keywords stand out from prose. Only those in
a script that none of the languages uses form a group of their own.

Prose in any other language says its own small words again and again, which lists
of keywords do not. Where such words make up a good part of a document, none of the
known languages fits it, and its words are not compared.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.tables import WORD, read_documents, stored, text_or_empty

#: Very common words of each language, which make up a large part of its running text.
COMMON_WORDS = {
    "de": ["das", "dem", "den", "der", "des", "die", "ein", "für", "ist", "mit", "nicht", "sich", "und", "von", "zu"],
    "en": ["a", "and", "are", "by", "for", "from", "in", "is", "of", "on", "that", "the", "this", "to", "was", "with"],
    "es": ["con", "de", "del", "el", "en", "la", "las", "los", "para", "por", "que", "se", "su", "un", "una", "y"],
    "fr": ["dans", "de", "des", "du", "en", "est", "et", "la", "le", "les", "par", "pas", "pour", "que", "qui", "un", "une"],
}

#: Character classes of the histogram, as regular expressions; what is left of the words is the last class.
CHARACTER_CLASSES = {"lower": r"\p{Ll}+", "upper": r"\p{Lu}+", "caseless": r"[\p{Lo}\p{Lm}\p{M}]+", "digits": r"\p{N}+", "stops": r"[.,;:'’\"()-]+"}

#: Groups of documents without common words: in Latin letters or none at all, and in other scripts.
WORDLESS, OTHER_SCRIPT = "wordless", "other"

LONGEST_COMMON_WORD = max(len(word) for words in COMMON_WORDS.values() for word in words)

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
CHARACTER_DISTANCE = 0.2
WORD_DISTANCE = 0.3
LEAST_CHARACTERS = 200
LEAST_WORDS_TO_COMPARE = 100
#: Repeats of short words of no known language, in percent of all words, from which a document counts as prose in another one.
OTHER_LANGUAGE_PERCENT = 5


def _repeated_words(text: str) -> Column:
    """Words that lie in a three-word window found twice or more in a text of single-spaced words.

    The windows are sorted with their places, so equal ones are neighbours.
    """
    return F.expr(rf"""
        transform(
            array(sort_array(transform(regexp_extract_all({text}, '(?=([^ ]+ [^ ]+ [^ ]+))[^ ]+', 1), (words, place) -> struct(words, place)))),
            sorted -> size(array_distinct(flatten(transform(
                filter(sorted, (w, i) -> w.words <=> get(sorted, i - 1).words or w.words <=> get(sorted, i + 1).words),
                w -> sequence(w.place, w.place + 2)))))
        )[0]""")


def _spoken(language: str) -> Column:
    """How many of the common words in ``hits`` belong to the language."""
    words = COMMON_WORDS[language]
    n = F.size(F.filter("hits", lambda hit: hit.isin(words)))
    return F.struct(n.alias("n"), F.lit(language).alias("language"), F.array(*map(F.lit, words)).alias("words"))


def measure(docs: DataFrame) -> DataFrame:
    """Counts behind the rules for every row of ``docs``; a null text has no words.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, those of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``; ``n_other_repeats``, repeats of short words that are common in
    no known language; ``language``, or the group of those without common words; ``characters``, the size of each class;
    ``common``, how often each common word of the language occurs.
    """
    text = text_or_empty()
    spaced = docs.select("doc_id", text.alias("text"), F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")).alias("spaced"))
    every_word = sorted({word for words in COMMON_WORDS.values() for word in words})
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    counted = spaced.select(
        "doc_id",
        F.when(F.col("spaced") == "", 0).otherwise(F.length("spaced") - F.length(F.replace("spaced", F.lit(" "), F.lit(""))) + 1).cast("long").alias("n_words"),
        F.length(F.replace("spaced", F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.transform(F.array(lines), lambda seen: F.size(seen) - F.size(F.array_distinct(seen)))[0].cast("long").alias("n_dup_lines"),
        _repeated_words("spaced").cast("long").alias("n_repeat_words"),
        F.array(*[F.length("spaced") - F.length(F.regexp_replace("spaced", part, "")) for part in CHARACTER_CLASSES.values()]).alias("classes"),
        "spaced",
        F.regexp_extract_all(F.lower("spaced"), F.lit(rf"(?<!\p{{L}})\p{{L}}{{1,{LONGEST_COMMON_WORD}}}+(?!\p{{L}})"), F.lit(0)).alias("short"),
    )
    sorted_out = counted.select(
        "*", F.filter("short", lambda word: word.isin(every_word)).alias("hits"), F.filter("short", lambda word: ~word.isin(every_word)).alias("others")
    )
    best = sorted_out.withColumn("best", F.array_max(F.array(*[_spoken(name) for name in COMMON_WORDS])))
    latin = F.length("spaced") - F.length(F.regexp_replace("spaced", r"\p{IsLatin}+", ""))
    letters = reduce(add, [F.col("classes")[i] for i, name in enumerate(CHARACTER_CLASSES) if name in ("lower", "upper", "caseless")])
    return best.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.size("others") - F.size(F.array_distinct("others"))).cast("long").alias("n_other_repeats"),
        F.when(F.col("best.n") > 0, F.col("best.language")).when(2 * latin >= letters, WORDLESS).otherwise(OTHER_SCRIPT).alias("language"),
        F.concat("classes", F.array((F.col("word_chars") - reduce(add, [F.col("classes")[i] for i in range(len(CHARACTER_CLASSES))])).cast("int"))).alias("characters"),
        F.expr("transform(best.words, word -> size(filter(hits, hit -> hit = word)))").alias("common"),
    )


def _shares(counts: str, total: str) -> Column:
    """``counts`` as parts of ``total``."""
    return F.expr(f"transform({counts}, n -> n / greatest({total}, 1))")


def _with_rest(shares: str) -> Column:
    """``shares`` and what is missing to 1."""
    return F.expr(f"concat({shares}, array(greatest(1 - aggregate({shares}, 0D, (sum, x) -> sum + x), 0D)))")


def jensen_shannon(p: str, q: str) -> str:
    """Distance of two distributions given as arrays, in SQL: the root of their divergence in bits."""
    half = "coalesce({0} * log2({0} / nullif(({0} + {1}) / 2, 0)), 0D)"
    terms = f"zip_with({p}, {q}, (x, y) -> if(x > 0, {half.format('x', 'y')}, 0D) + if(y > 0, {half.format('y', 'x')}, 0D))"
    return f"sqrt(greatest(aggregate({terms}, 0D, (sum, x) -> sum + x) / 2, 0D))"


def _nearest_language(measured: DataFrame, references: DataFrame) -> DataFrame:
    """``measured`` with wordless documents moved to the language nearest by characters, if there is any."""
    spoken = references.where(F.col("language").isin(*COMMON_WORDS)).agg(F.collect_list(F.struct("language", "usual_characters")).alias("spoken"))
    nearest = F.expr(f"array_min(transform(spoken, known -> struct({jensen_shannon('character_shares', 'known.usual_characters')} as distance, known.language as language))).language")
    moved = F.when(F.col("language") == WORDLESS, F.coalesce(nearest, "language")).otherwise(F.col("language"))
    return measured.withColumn("wordless", F.col("language") == WORDLESS).crossJoin(F.broadcast(spoken)).withColumn("language", moved).drop("spoken")


def language_references(measured: DataFrame) -> DataFrame:
    """``language, usual_characters, usual_words``: what text of each language looks like, over all documents.

    Character classes take the median share, which a large group of odd
    documents does not move; common words take the mean share.
    """
    classes = [F.percentile_approx(F.col("character_shares")[i], 0.5, 1000).alias(f"class{i}") for i in range(len(CHARACTER_CLASSES) + 1)]
    most = max(map(len, COMMON_WORDS.values()))
    words = [F.avg(F.get("word_shares", F.lit(i))).alias(f"word{i}") for i in range(most)]
    grouped = measured.where("n_words > 0").groupBy("language").agg(*classes, *words)
    raw = grouped.select(
        "language", F.array(*[f"class{i}" for i in range(len(classes))]).alias("raw"), F.array_compact(F.array(*[f"word{i}" for i in range(most)])).alias("usual")
    )
    return raw.select("language", F.expr("transform(raw, x -> x / nullif(aggregate(raw, 0D, (sum, y) -> sum + y), 0))").alias("usual_characters"), _with_rest("usual").alias("usual_words"))


def judge(docs: DataFrame, character_distance: float = CHARACTER_DISTANCE, word_distance: float = WORD_DISTANCE) -> DataFrame:
    """The counts of :func:`measure` with distances and verdicts, for every row of ``docs``.

    ``base_failed``: fewer than 50 words, or over half of them in repeated
    windows. ``kept``: neither that nor a distance above its threshold. A document
    shorter than a comparison's minimum length passes it, and prose in a language
    without a word list passes the comparison of words.
    """
    measured = measure(docs).withColumn("character_shares", _shares("characters", "word_chars")).withColumn("word_shares", _shares("common", "n_words"))
    measured = stored(measured, "quality-counts")
    references = stored(language_references(measured), "language-references")
    all_rest = F.expr("transform(usual_words, (share, i) -> if(i + 1 < size(usual_words), 0D, 1D))")
    compared = (
        _nearest_language(measured, references)
        .join(references, "language", "left")
        .withColumn("own_words", F.when(F.col("wordless"), all_rest).otherwise(_with_rest("word_shares")))
        .withColumn("character_distance", F.expr(jensen_shannon("character_shares", "usual_characters")))
        .withColumn("word_distance", F.expr(jensen_shannon("own_words", "usual_words")))
    )
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    odd_characters = (F.col("word_chars") >= LEAST_CHARACTERS) & (F.col("character_distance") > character_distance)
    known_language = 100 * F.col("n_other_repeats") < OTHER_LANGUAGE_PERCENT * F.col("n_words")
    odd_words = (F.col("n_words") >= LEAST_WORDS_TO_COMPARE) & known_language & (F.col("word_distance") > word_distance)
    return compared.select(
        *["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        base_failed.alias("base_failed"),
        (~base_failed & ~F.coalesce(odd_characters | odd_words, F.lit(False))).alias("kept"),
        *["language", "character_distance", "word_distance"],
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, distances and verdict for every document of the whole ``documents`` table."""
    return judge(read_documents(spark, tables_dir))
