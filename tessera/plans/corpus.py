"""Queries over ``corpus_lines`` (line_id, path, line_no, line): lines of plain text files.

Every query takes ``(spark, tables_dir)`` and returns a lazy DataFrame over the whole table.
Tokenizing, counting and ranking all run as built-in expressions; Python only sees distinct
words where Unicode case folding needs it, and per-partition summaries for heavy hitters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import text_format as tf
from tessera.functions.records import strip_one_cr
from tessera.functions.tokenize import BUILTIN_NAMES, is_blank, resolve_tokenizer, tokens
from tessera.functions import unicode as uni
from tessera.operators import sketches, summaries
from tessera.operators.aggregate import count_globally, top_k, top_k_per_group, words_by_count
from tessera.operators.debug import debug_tap as tap
from tessera.operators.tokens import TokenizerSpec, explode_tokens, token_counts
from tessera.plans.tables import read_spread, read_table
from tessera.session import scratch_path, shuffle_tasks

TABLE = "corpus_lines"


def corpus(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_spread(spark, tables_dir, TABLE, columns)


# --- token tables ---------------------------------------------------------------------------


def token_table(spark: SparkSession, tables_dir: str, tokenizer: TokenizerSpec) -> DataFrame:
    """(line_id, pos, token) for every corpus line under ``tokenizer``."""
    lines = corpus(spark, tables_dir, ["line_id", "line"])
    return explode_tokens(lines, tokenizer, keep=["line_id"], with_pos=True)


def tokenize_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Space-rule tokens with their 1-based position in the line."""
    return token_table(spark, tables_dir, "space")


def tokenize_apostrophe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ASCII letter-and-apostrophe tokens with their position."""
    return token_table(spark, tables_dir, "apostrophe")


def tokenize_contraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ASCII letter runs with an optional apostrophe-letter suffix, with their position."""
    return token_table(spark, tables_dir, "contraction")


def tokenize_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unicode letter runs with their position."""
    return token_table(spark, tables_dir, "letters")


def tokenizer_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line: token counts under the four tokenizers and whether all four lists are equal."""
    lines = corpus(spark, tables_dir, ["line_id", "line"])
    arrays = lines.select("line_id", *[tokens(F.col("line"), name).alias(name) for name in BUILTIN_NAMES])
    return arrays.select(
        "line_id",
        *[F.size(name).cast("int").alias(f"n_{name}") for name in BUILTIN_NAMES],
        (
            (F.col("space") == F.col("apostrophe"))
            & (F.col("apostrophe") == F.col("contraction"))
            & (F.col("contraction") == F.col("letters"))
        ).alias("all_agree"),
    )


# --- word counts ----------------------------------------------------------------------------


def word_counts(lines: DataFrame, debug: bool = False) -> DataFrame:
    """(word, n, tuple_line): case-sensitive space-token frequencies with their tuple text."""
    counts = token_counts(lines, "space")
    counts = tap(counts, enabled=debug, label="word_count")
    return counts.select("word", "n", tf.tuple_text(F.col("word"), F.col("n")).alias("tuple_line"))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of every space token over all lines, with its ``('word', n)`` text line."""
    return word_counts(corpus(spark, tables_dir, ["line"]))


def word_count_all_tokenizers(
    spark: SparkSession, tables_dir: str, tokenizers: dict[str, TokenizerSpec] | None = None
) -> DataFrame:
    """(tokenizer, word, n) under each tokenizer, side by side.

    ``tokenizers`` maps a label to a built-in name or a user ``Column -> array`` function. The
    lines are tokenized by every tokenizer in one pass: a stacked array of (tokenizer, pieces)
    is exploded twice and each piece finished by its tokenizer's clean step, so the corpus is
    scanned once and the counts share one aggregation.
    """
    chosen = {label: resolve_tokenizer(spec) for label, spec in (tokenizers or {n: n for n in BUILTIN_NAMES}).items()}
    lines = corpus(spark, tables_dir, ["line"])
    stacked = lines.select(
        F.explode(
            F.array(*[F.struct(F.lit(label).alias("tokenizer"), tok.split(F.col("line")).alias("pieces"))
                      for label, tok in chosen.items()])
        ).alias("t")
    )
    pieces = stacked.select(F.col("t.tokenizer").alias("tokenizer"), F.explode("t.pieces").alias("piece"))
    word = F.col("piece")
    for label, tok in chosen.items():
        if tok.clean is not None:
            word = F.when(F.col("tokenizer") == label, tok.clean(F.col("piece"))).otherwise(word)
    words = pieces.select("tokenizer", word.alias("word"))
    return words.groupBy("tokenizer", "word").agg(F.count(F.lit(1)).alias("n"))


def vocabulary_size_by_tokenizer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(tokenizer, tokens, distinct_words): token total and exact vocabulary per tokenizer."""
    counts = word_count_all_tokenizers(spark, tables_dir)
    return counts.groupBy("tokenizer").agg(
        F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("distinct_words")
    )


#: Lines of a file whose words are counted by one task, and tasks that share the words of a file.
COUNT_BLOCK, WORD_SHARES = 10_000, 8


def counts_per_file(spark: SparkSession, tables_dir: str, tokenizer: TokenizerSpec) -> DataFrame:
    """(path, word, n): token frequencies per source file.

    Words are counted in blocks of lines first, then the blocks of a file are added up, a share of
    its words in each task. Both steps get more tasks as the table grows, so none has to hold more
    words, and a long file is never one task's work.
    """
    scan = read_table(spark, tables_dir, TABLE, ["path", "line_no", "line"])
    tasks = shuffle_tasks(scan)
    lines = scan.select("path", F.floor(F.col("line_no") / COUNT_BLOCK).alias("block"), "line")
    blocks = token_counts(lines.repartition(tasks, "path", "block"), tokenizer, keys=["path", "block"])
    shares = blocks.select("path", F.pmod(F.xxhash64("word"), F.lit(WORD_SHARES)).alias("share"), "word", "n")
    counts = shares.repartition(tasks, "path", "share").groupBy("path", "share", "word").agg(F.sum("n").alias("n"))
    return counts.select("path", "word", "n")


def word_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, word, n): space-token frequencies per source file."""
    return counts_per_file(spark, tables_dir, "space")


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, files, n): letter words with the number of files holding them and their total."""
    per_file = counts_per_file(spark, tables_dir, "letters")
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files"), F.sum("n").alias("n"))


def case_folded_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, n): letter-word frequencies where case and Unicode composition do not matter.

    Lines are composed (NFC) before tokenizing. Folding (lower case, then NFC) is applied to the
    distinct tokens after a first count, so Python sees the vocabulary, not every occurrence.
    """
    lines = corpus(spark, tables_dir, ["line"]).select(uni.nfc(F.col("line")).alias("line"))
    counts = token_counts(lines, "letters")
    folded = counts.select(uni.lower_nfc(F.col("word")).alias("word"), "n")
    return folded.groupBy("word").agg(F.sum("n").alias("n"))


def word_bigram_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(first, second, n): adjacent letter-word pairs within a line, never across lines."""
    lines = corpus(spark, tables_dir, ["line"])
    words = lines.select(tokens(F.col("line"), "letters").alias("w"))
    m = F.greatest(F.size("w") - 1, F.lit(0))
    pairs = words.select(
        F.explode(
            F.zip_with(F.slice("w", 1, m), F.slice("w", 2, m), lambda a, b: F.struct(a.alias("first"), b.alias("second")))
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.first").alias("first"), F.col("p.second").alias("second")).agg(
        F.count(F.lit(1)).alias("n")
    )


# --- top words ------------------------------------------------------------------------------


def top_words(lines: DataFrame, tokenizer: TokenizerSpec, k: int = 5) -> DataFrame:
    """(rank, word, n, line): the k most frequent tokens, ties by word, as ``word: n`` lines."""
    ranked = top_k(token_counts(lines, tokenizer), k, words_by_count())
    return ranked.select("rank", "word", "n", tf.count_line(F.col("word"), F.col("n")).alias("line"))


def top_words_apostrophe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five most frequent ASCII letter-and-apostrophe words."""
    return top_words(corpus(spark, tables_dir, ["line"]), "apostrophe")


def top_words_contraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five most frequent words under the contraction tokenizer."""
    return top_words(corpus(spark, tables_dir, ["line"]), "contraction")


def count_block(ranked: DataFrame) -> DataFrame:
    """One row ``block``: every ``word: n`` line followed by LF, in rank order; none if empty."""
    entries = F.sort_array(F.collect_list(F.struct("rank", "line")))
    block = ranked.agg(F.array_join(F.transform(entries, lambda e: F.concat(e["line"], F.lit("\n"))), "").alias("block"))
    return block.where(F.col("block") != F.lit(""))


def top_words_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five most frequent Unicode-letter words as one text block."""
    return count_block(top_words(corpus(spark, tables_dir, ["line"]), "letters"))


def top_words_per_file(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """(path, rank, word, n): the k most frequent letter words of every file."""
    counts = counts_per_file(spark, tables_dir, "letters")
    return top_k_per_group(counts, ["path"], k, words_by_count()).select("path", "rank", "word", "n")


def file_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """(path, rank, word, n, files, score): the ``k`` letter words that tell each file from the others.

    The score is n * ln(all files / files holding the word), to six decimals.
    """
    counts = counts_per_file(spark, tables_dir, "letters")
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    all_files = corpus(spark, tables_dir, ["path"]).select(F.count_distinct("path")).scalar()
    score = F.round(F.col("n") * F.log(all_files / F.col("files")), 6).alias("score")
    scored = counts.join(files, "word").select("path", "word", "n", "files", score)
    ranked = top_k_per_group(scored, ["path"], k, words_by_count(n="score"))
    return ranked.select("path", "rank", "word", "n", "files", "score")


# --- speeches -------------------------------------------------------------------------------

#: A line that opens a speech: a name in capitals, directly followed by a full stop or TAB.
SPEECH_OPENING = "^ *(\\p{Lu}{2,}(?: \\p{Lu}{2,})*)[.\t]"
#: Lines of a file that are looked through in order by one task.
SPEECH_BLOCK = 50_000


def speaker_speech_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, speaker, speeches, words, longest_speech): who speaks how much in each play.

    A speech runs from its opening to the next one of the file. Files are read in blocks of lines,
    so a long one is shared by many tasks; what a block holds before its first opening belongs to
    the last speech of the blocks before. A line ingested twice counts once.
    """
    rows = corpus(spark, tables_dir, ["line_id", "path", "line_no", "line"])
    lines = rows.groupBy("path", "line_no").agg(F.min_by("line", "line_id").alias("line"))
    speaker = F.regexp_extract("line", SPEECH_OPENING, 1)
    said = F.regexp_replace("line", SPEECH_OPENING, "")
    lines = lines.select(
        "path", "line_no", F.floor(F.col("line_no") / SPEECH_BLOCK).alias("block"),
        F.when(speaker != "", F.struct("line_no", speaker.alias("speaker"))).alias("opening"),
        F.size(tokens(said, "letters")).alias("words"),
    )
    in_order = Window.partitionBy("path", "block").orderBy("line_no")
    parts = lines.withColumn("speech", F.last("opening", ignorenulls=True).over(in_order)).groupBy("path", "block", "speech").agg(
        F.sum("words").alias("words")
    )
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = parts.groupBy("path", "block").agg(F.max("speech").alias("last"))
    before = blocks.select("path", "block", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    speeches = (
        parts.join(before, ["path", "block"])
        .groupBy("path", F.coalesce("speech", "before").alias("speech"))
        .agg(F.sum("words").alias("words"))
        .where(F.col("speech").isNotNull())
    )
    return speeches.groupBy("path", F.col("speech.speaker").alias("speaker")).agg(
        F.count(F.lit(1)).alias("speeches"), F.sum("words").alias("words"), F.max("words").alias("longest_speech")
    )


# --- profiles -------------------------------------------------------------------------------


def file_line_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per path: lines, blank lines, space tokens, empty tokens, code points and CRLF lines."""
    raw = corpus(spark, tables_dir, ["path", "line"])
    lines = raw.select(
        "path",
        strip_one_cr(F.col("line")).alias("text"),
        F.col("line").endswith("\r").alias("crlf"),
    )
    words = tokens(F.col("text"), "space")
    per_line = lines.select(
        "path",
        is_blank(F.col("text")).alias("blank"),
        F.size(words).alias("tokens"),
        (F.size(words) - F.size(F.array_remove(words, ""))).alias("empty_tokens"),
        F.length("text").alias("chars"),
        "crlf",
    )
    return per_line.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("blank").alias("blank_lines"),
        F.sum("tokens").cast("bigint").alias("tokens"),
        F.sum("empty_tokens").cast("bigint").alias("empty_tokens"),
        F.sum("chars").cast("bigint").alias("chars"),
        F.count_if("crlf").alias("crlf_lines"),
    )


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank line texts held by two or more rows: (line, copies, files, first_line_id)."""
    lines = corpus(spark, tables_dir, ["line_id", "path", "line"]).select(
        "line_id", "path", strip_one_cr(F.col("line")).alias("line")
    )
    return (
        lines.where(~is_blank(F.col("line")))
        .groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("path").alias("files"),
            F.min("line_id").alias("first_line_id"),
        )
        .where(F.col("copies") >= 2)
    )


def count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row ``n``: the number of corpus rows, 0 for an empty table."""
    return count_globally(read_table(spark, tables_dir, TABLE, ["line_id"]))


def line_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line lengths in code points (one trailing CR removed): count, max, p50, p90, p99."""
    lengths = corpus(spark, tables_dir, ["line"]).select(F.length(strip_one_cr(F.col("line"))).cast("bigint").alias("len"))
    q = sketches.quantiles(F.col("len"), [0.5, 0.9, 0.99])
    stats = lengths.agg(F.count(F.lit(1)).alias("lines"), F.max("len").alias("max_len"), q.alias("q"))
    return stats.select("lines", "max_len", *[F.col("q")[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])])


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(tokens, distinct_words): exact token total and estimated vocabulary (within 2 %)."""
    words = explode_tokens(corpus(spark, tables_dir, ["line"]), "space", token_col="word")
    return sketches.distinct_estimate(words, "word")


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letter words making up at least 0.1 % of tokens: (word, n_est, tokens)."""
    words = explode_tokens(corpus(spark, tables_dir, ["line"]), "letters", token_col="word")
    return sketches.heavy_hitters(words, "word", share=0.001, error_share=0.0005)


def write_text_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every line (one trailing CR removed) to a new text folder and read the folder back."""
    from tessera.sources.text import read_lines_back
    from tessera.sources.text import write_text_lines as write_lines

    folder = output_dir or scratch_path(spark, "text-lines")
    lines = corpus(spark, tables_dir, ["line"]).select(strip_one_cr(F.col("line")).alias("line"))
    write_lines(lines, folder, "line")
    return read_lines_back(spark, folder)


def debug_tap(spark: SparkSession, tables_dir: str, enabled: bool = False) -> DataFrame:
    """All corpus rows unchanged; each row logged once when ``enabled``."""
    rows = read_table(spark, tables_dir, TABLE, ["line_id", "path", "line_no", "line"])
    return tap(rows, enabled=enabled, label="corpus_lines")



def distinct_words_by_file_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(folder, files, distinct_words): exact vocabulary of all files in every folder, at any depth.

    Each file is summarised once, in a table; every folder is answered from there.
    """
    folder = scratch_path(spark, "file-words")
    lines = corpus(spark, tables_dir, ["path", "line"])
    words = explode_tokens(lines, "letters", keep=["path"], token_col="word").union(lines.select("path", F.lit(None)))
    summaries.add_files(spark, words, folder, part=0)
    paths = spark.read.parquet(f"{folder}/files").select("path").distinct()
    parts = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")))
    sets = paths.where(F.contains("path", F.lit("/"))).select(F.explode(above).alias("set"), "path")
    return summaries.vocabulary_of_sets(spark, sets, folder).withColumnRenamed("set", "folder")
