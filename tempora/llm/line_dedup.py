"""Removing lines that repeat an earlier line, small changes included.

A line goes if an earlier line (smaller document id, then smaller line
number) has nearly the same shingles of five words: a Jaccard similarity of
at least ``percent``.  The similarity join is exact and uses DataFrame
functions only:

* Lines with equal sets form a class, represented by its first line.
* The shingles of a line are its tokens, ordered from rare to frequent.  Two
  similar lines must share a token among the first few, so only these are
  matched; sizes and positions rule out most pairs that share one.
* Each line is first compared with the earliest line sharing a rare token.
  Only lines this doesn't settle are compared with the others, so a large
  group of near copies costs one comparison each instead of all pairs.
* Where many lines share a token, their tokens are ordered again, by the number
  of lines that hold each: among much changed copies of one text only those
  with few changes then still meet.

Single words would not do as tokens: however rare, each is shared by ever
more lines as a corpus grows, and with it the pairs to compare.  A shingle
counts as at most as frequent as its first word, whose hash bucket is
counted over the whole corpus.

Odd input: NULL texts stay NULL; a line shorter than a shingle has one
token, so it goes only if an earlier line has the same words; lines without a
word stay; rows that share an id are told apart by their text, and fully
repeated rows are treated alike, as one document.  Ids must be whole numbers;
a NULL id sorts first.  Extra columns pass through, whatever their names;
``n_removed`` replaces a column of that name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.llm.text import let, pieces, words
from tempora.session import ScratchTable, cut_lineage

WIDTH = 5
RANK_BITS = 14
CODE_BITS = 49
LINE_BITS = 40
# Tokens shared by more lines than this are ordered anew by their own counts.
BUSY = 32


def _bucket(word: Column) -> Column:
    return F.hash(word).bitwiseAND(F.lit((1 << RANK_BITS) - 1))


def rarity_ranks(docs: DataFrame, text_col: str) -> list[int]:
    """Rank of each hash bucket of words by how often they occur, rarest first."""
    lines = docs.select(F.explode(F.split(text_col, "\n")).alias("content"))
    found = lines.select(F.explode(pieces(F.col("content"))).alias("word"))
    counts = dict(found.groupBy(_bucket(F.col("word")).alias("b")).count().collect())
    order = sorted(range(1 << RANK_BITS), key=lambda b: (counts.get(b, 0), b))
    ranks = [0] * len(order)
    for rank, bucket in enumerate(order):
        ranks[bucket] = rank
    return ranks


def _with_codes(lines: DataFrame, ranks: list[int]) -> DataFrame:
    """``lines`` with the distinct shingle ``codes`` of ``content``, rare ones first.

    No step can yield NULL elements, so that Spark sorts and compares plain numbers.
    """
    others = [c for c in lines.columns if c != "content"]
    table = F.split(F.lit(",".join(str(r << CODE_BITS) for r in ranks)), ",").cast("array<long>")

    def short(hashed: Column) -> Column:
        return F.shiftrightunsigned(hashed, 64 - CODE_BITS)

    def ranked(word: Column) -> Column:
        return F.get(table, _bucket(word)).bitwiseOR(short(F.xxhash64(word)))

    # Each step is a projection of its own: Spark compiles these, but interprets and copies what stands in a lambda.
    count = F.greatest(F.size("marks") - WIDTH + 1, F.least(F.size("marks"), F.lit(1)))
    filler = F.array_repeat(F.lit(0).cast("long"), WIDTH - 1)
    marked = lines.select(*others, F.transform(words(F.col("content")), ranked).alias("marks"))
    padded = marked.select(*others, F.concat("marks", filler).alias("marks"), count.alias("count"))
    pairs = F.zip_with("marks", F.slice("marks", F.lit(2), F.size("marks")), lambda a, b: F.xxhash64(a, b))
    paired = padded.select(*others, "count", F.slice("marks", F.lit(1), F.col("count")).alias("starts"), pairs.alias("pairs"))
    # The first word's mark, its lower bits mixed with those of the two pairs after it.
    rest = F.zip_with(F.slice("pairs", F.lit(2), F.col("count")), F.slice("pairs", F.lit(4), F.col("count")), lambda a, b: short(F.xxhash64(a, b)))
    codes = F.zip_with("starts", rest, lambda m, r: F.coalesce(m.bitwiseXOR(r), F.lit(0).cast("long")))
    return paired.select(*others, F.sort_array(F.array_distinct(codes)).alias("codes"))


def _doc_key(doc_id: Column) -> Column:
    return F.coalesce(doc_id.cast("long"), F.lit(-(1 << 63)))


def _text_mark(text: Column) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(1 << 16))


def _numbered(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every line with its document (``doc``) and its place there (``line``).

    The place holds some bits of the text's hash above the line number, which
    separates rows that share an id.
    """
    mark = F.shiftleft(_text_mark(F.col(text_col)), LINE_BITS)
    lines = docs.select(_doc_key(F.col(id_col)).alias("doc"), mark.alias("mark"), F.posexplode(F.split(text_col, "\n")).alias("number", "content"))
    return lines.select("doc", (F.col("mark") + F.col("number")).alias("line"), "content")


def _with_numbers(docs: DataFrame, lines: DataFrame, id_col: str, text_col: str, how: str) -> DataFrame:
    """``docs`` with the numbers of those of their lines that are in ``lines`` (``numbers_``)."""
    number = F.col("line").bitwiseAND(F.lit((1 << LINE_BITS) - 1)).cast("int")
    per_doc = lines.groupBy(F.col("doc").alias("doc_"), F.shiftrightunsigned("line", LINE_BITS).alias("mark_")).agg(
        F.sort_array(F.collect_set(number)).alias("numbers_")
    )
    same = (_doc_key(docs[id_col]) == F.col("doc_")) & (_text_mark(docs[text_col]) == F.col("mark_"))
    return docs.join(per_doc, same, how)


def _shared_least(a: Column, b: Column, percent: int) -> Column:
    """Fewest common tokens with which sets of these sizes are similar enough."""
    return F.ceil((a + b) * percent / (100 + percent) - 1e-9)


def _prefix_size(size: Column, percent: int) -> Column:
    return size - F.ceil(size * percent / 100 - 1e-9).cast("int") + 1


def _prefix(codes: str, percent: int) -> Column:
    """The first few of a set's ordered tokens: similar sets share one of them."""
    return F.slice(codes, F.lit(1), _prefix_size(F.size(codes), percent))


def _by_own_counts(sets: DataFrame, percent: int) -> DataFrame:
    """(``token``, ``at``, ``size``, ``place``) of the first few tokens of each of the ``sets``,
    those first that the fewest of them hold.

    Copies of one text with many changes share most tokens, but hardly the
    rarest: each change makes new ones.
    """
    size = F.size("codes")
    tokens = sets.select("at", size.alias("size"), _prefix_size(size, percent).alias("first_few"), F.explode("codes").alias("token"))
    counts = cut_lineage(tokens.groupBy("token").agg(F.count("*").alias("lines")).filter("lines > 1"))
    # Tokens of a single line come first and match nothing, so their number is enough.
    ordered = (
        tokens.join(counts.hint("shuffle_hash"), "token")
        .groupBy("at", "size", "first_few")
        .agg(F.sort_array(F.collect_list(F.struct("lines", "token"))).alias("codes"))
        .withColumn("single", F.col("size") - F.size("codes"))
        .filter("single < first_few")
    )
    placed = ordered.select("at", "size", "single", F.posexplode(F.expr("slice(codes, 1, first_few - single)")).alias("nth", "code"))
    return placed.select("code.token", "at", "size", (F.col("single") + F.col("nth")).alias("place"))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The later lines of those pairs whose whole token sets are similar."""
    a = sets.select(F.col("at").alias("late"), F.col("codes").alias("late_codes"))
    b = sets.select(F.col("at").alias("early"), F.col("codes").alias("early_codes"))
    common = F.size(F.array_intersect("late_codes", "early_codes"))
    least = _shared_least(F.size("late_codes"), F.size("early_codes"), percent)
    found = pairs.distinct().join(a, "late").join(b, "early").filter(common >= least)
    return cut_lineage(found.select("late").distinct())


def lines_to_keep(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80
) -> DataFrame:
    """(``doc``, ``line``) of every line that repeats no earlier one."""
    ranks = rarity_ranks(docs, text_col)
    size = F.size("codes")
    # A line without a word is a class of its own, of size 0.
    blank = size == 0
    classes = ScratchTable(
        _with_codes(_numbered(docs, id_col, text_col), ranks)
        .select(
            F.struct("doc", "line").alias("at"),
            F.when(blank, F.col("doc")).otherwise(F.xxhash64("codes")).alias("k1"),
            F.when(blank, F.col("line")).otherwise(F.hash("codes")).alias("k2"),
            size.alias("size"),
            _prefix("codes", percent).alias("prefix"),
        )
        .groupBy("k1", "k2", "size")
        .agg(F.min("at").alias("at"), F.first("prefix").alias("prefix"))
        .select("at", "size", "prefix")
    )

    # A small set is similar to none but its equals if one more word is already too many.
    matched = classes.frame.filter(100 * F.col("size") >= percent * (F.col("size") + 1))
    # Plain columns until the rows are together: structs would make the shuffle much larger.
    by_size = Window.partitionBy("token").orderBy("size")
    holders = by_size.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    held = matched.select("at.doc", "at.line", "size", F.posexplode("prefix").alias("place", "token")).select(
        "token", "doc", "line", "size", "place",
        F.count("*").over(holders).alias("lines"),
        F.min(F.struct("doc", "line", "size", "place")).over(holders).alias("first"),
        F.lag("size").over(by_size).alias("smaller"),
        F.lead("size").over(by_size).alias("larger"),
    )
    # If not even the holders next in size are near enough, the token matches this line with none.
    near = (100 * F.col("smaller") >= percent * F.col("size")) | (100 * F.col("size") >= percent * F.col("larger"))
    first = F.expr("struct(struct(first.doc AS doc, first.line AS line) AS at, first.size AS size, first.place AS place)")
    shared_table = ScratchTable(
        held.filter(near).select("token", F.struct("doc", "line").alias("at"), "size", "place", "lines", first.alias("first"))
    )
    shared = shared_table.frame

    def fits(early_size: Column, early_place: Column, late_size: Column, late_place: Column) -> Column:
        smaller, larger = F.least(early_size, late_size), F.greatest(early_size, late_size)
        left = F.least(early_size - early_place, late_size - late_place)
        return (100 * smaller >= percent * larger) & (left >= _shared_least(early_size, late_size, percent))

    to_first = shared.filter(
        (F.col("at") != F.col("first.at")) & fits(F.col("first.size"), F.col("first.place"), F.col("size"), F.col("place"))
    ).select(F.col("at").alias("late"), F.col("first.at").alias("early"))

    wanted = _with_numbers(docs.select(id_col, text_col), shared.select("at.doc", "at.line"), id_col, text_col, "inner")
    # Repeated rows are already side by side after that join, so this moves no text.
    wanted = wanted.dropDuplicates(["doc_", "mark_"])
    found = F.explode(let(F.split(text_col, "\n"), lambda x: F.transform("numbers_", lambda i: F.struct(i.alias("i"), F.get(x, i).alias("content")))))
    fetched = wanted.select("doc_", "mark_", found.alias("found")).select(
        F.struct(F.col("doc_").alias("doc"), (F.shiftleft("mark_", LINE_BITS) + F.col("found.i")).alias("line")).alias("at"),
        "found.content",
    )
    sets_table = ScratchTable(_with_codes(fetched, ranks))
    sets = sets_table.frame
    settled = _similar(to_first, sets, percent)

    # Tokens that few lines share are matched as they are.  The lines of the other
    # tokens are matched anew, with their tokens ordered by how many lines hold them.
    rare = shared.filter(F.col("lines") <= BUSY).select("token", "at", "size", "place", "first")
    busy = shared.filter(F.col("lines") > BUSY).select("at").distinct()
    again_table = ScratchTable(_by_own_counts(sets.join(busy, "at"), percent))
    again = again_table.frame

    def candidates(tokens: DataFrame, early: DataFrame) -> DataFrame:
        late = tokens.join(settled, F.col("at") == F.col("late"), "left_anti").select(
            "token", F.col("at").alias("late"), F.col("size").alias("late_size"), F.col("place").alias("late_place")
        )
        early = early.select("token", F.col("at").alias("early"), "size", "place")
        near = fits(F.col("size"), F.col("place"), F.col("late_size"), F.col("late_place"))
        return late.join(early, "token").filter((F.col("early") < F.col("late")) & near).select("late", "early")

    others = candidates(rare, rare.filter(F.col("at") != F.col("first.at"))).union(candidates(again, again))
    settled = settled.union(_similar(others, sets, percent))
    kept = cut_lineage(classes.frame.join(settled, F.col("at") == F.col("late"), "left_anti").select("at.doc", "at.line"))
    for table in (classes, shared_table, sets_table, again_table):
        table.remove()
    return kept


def remove_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80
) -> DataFrame:
    """``docs`` with repeated lines taken out of the text, and how many (``n_removed``)."""
    order = docs.columns
    others = [c for c in order if c not in (id_col, text_col, "n_removed")]
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.struct(F.lit(0), *others).alias("others"))
    kept = lines_to_keep(docs, "id", "text", percent)
    numbers = F.coalesce("numbers_", F.array().cast("array<int>"))
    stay = let(F.split("text", "\n"), lambda x: F.transform(numbers, lambda i: F.get(x, i)))
    removed = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n")) - F.size(numbers))
    left = F.when(F.col("text").isNotNull(), F.array_join(stay, "\n"))
    result = _with_numbers(docs, kept, "id", "text", "left").select(
        "id", left.alias("text"), "others", removed.alias("n_removed")
    )
    names = {id_col: F.col("id"), text_col: F.col("text")} | {c: F.col("others")[c] for c in others}
    return result.select(*[names[c].alias(c) for c in order if c in names], "n_removed")
