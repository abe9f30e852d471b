"""Conversations without quotations, ordered by who replies to whom.

Chat turns often repeat what they answer, with a ``>`` before each quoted line and
more of them for quotes within quotes. Neighbouring quoted lines of one level make a
passage. Passages are cut out, normalised and hashed; the hash finds the earlier turn of
the same conversation that holds the passage, however its lines were broken, and so the
turn that is answered. Only built-in column functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlake.sources.tables import stored

_MARKS = r"^[ \t]*((?:>[ \t]?)+)"
_UNIT_END = r"(?<=[.!?])[ \t]+|(?<=[。！？])|\n"


def quote_level(line: Column) -> Column:
    """Number of quotation marks before a line."""
    return F.char_length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), "[^>]", ""))


def normalised(text: Column) -> Column:
    """Lower case, with every run of other characters than letters and digits as one space."""
    return F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def run_hashes(words: Column, top: Column) -> Column:
    """Hashes of the runs of 1, 2, 4 ... 2^``top`` words, one array by place for each length.

    ``words`` holds a hash for each word, at least 2^``top``. A run's hash is made of those
    of its two halves.
    """

    def doubled(levels: Column, step: Column) -> Column:
        runs, width = F.element_at(levels, -1), F.pow(F.lit(2), step - 1).cast("int")
        left = F.size(runs) - width
        return F.array_append(
            levels, F.zip_with(F.slice(runs, 1, left), F.slice(runs, width + 1, left), lambda x, y: F.xxhash64(x, y))
        )

    steps = F.when(top > 0, F.sequence(F.lit(1), top)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(steps, F.array(words), doubled)


def _top(count: Column) -> Column:
    """The largest n for which 2^n is at most ``count``."""
    return F.char_length(F.bin(count)) - 1


def _word_hashes(words: Column) -> Column:
    return F.transform(F.split(words, " "), lambda word: F.xxhash64(word))


def first_speakers(said: DataFrame, passages: DataFrame) -> DataFrame:
    """The first turn that holds each passage as a run of whole lines or sentences.

    ``said`` has ``conv_id``, ``turn`` and ``units`` (normalised lines and sentences in
    order, none empty); ``passages`` has ``conv_id`` and ``passage`` (normalised, not empty).
    Returns ``conv_id``, ``passage`` and ``source`` for those found. Any run of words is
    covered by two runs of 2^n words, one from its start and one to its end. So turns
    only list these runs, where a unit starts or ends, and joins on their hashes find the
    rest: no turn is compared with each passage, and equal turns are looked at once.
    """
    hashed = passages.distinct().withColumn("hashes", _word_hashes(F.col("passage")))
    hashed = hashed.withColumn("length", F.size("hashes")).withColumn("top", _top(F.col("length")))
    hashed = hashed.withColumn("runs", F.element_at(run_hashes(F.col("hashes"), F.col("top")), -1))
    asked = stored(
        hashed.select("conv_id", "passage", "length", "top", F.get("runs", F.lit(0)).alias("head"), F.element_at("runs", -1).alias("tail")),
        "asked-passages",
    )
    tops = asked.groupBy("conv_id").agg(F.collect_set("top").alias("tops"), F.max("top").alias("most"))
    texts = said.groupBy("conv_id", "units").agg(F.min("turn").alias("source")).join(tops, "conv_id")

    texts = texts.select("conv_id", "source", "tops", "most", F.transform("units", _word_hashes).alias("units"))

    def flags(test) -> Column:
        """For each word, whether its place in its unit passes ``test``."""
        return F.flatten(F.transform("units", lambda unit: F.transform(unit, lambda _, i: test(i, F.size(unit)))))

    texts = texts.select(
        "conv_id", "source", "tops", "most", F.flatten("units").alias("words"),
        flags(lambda i, n: i == 0).alias("first"), flags(lambda i, n: i == n - 1).alias("last"),
    )
    levels = run_hashes(F.col("words"), F.least("most", _top(F.size("words"))))

    def runs_of(top: Column) -> Column:
        # Arrays are zipped, not looked up by place, so that each is built once for a length.
        width = F.pow(F.lit(2), top).cast("int")
        number = F.size("words") - width + 1
        ends = F.zip_with(
            F.slice("first", 1, number), F.slice("last", width, number), lambda first, last: F.struct(first.alias("starts"), last.alias("ends"))
        )
        hashes = F.zip_with(F.get(F.col("levels"), top), ends, lambda h, e: F.struct(h.alias("hash"), e["starts"].alias("starts"), e["ends"].alias("ends")))
        places = F.transform(
            hashes,
            lambda run, i: F.struct(
                top.alias("top"), i.alias("place"), run["hash"].alias("hash"), run["starts"].alias("starts"), run["ends"].alias("ends")
            ),
        )
        return F.filter(places, lambda run: run["starts"] | run["ends"])

    fitting = F.filter("tops", lambda top: top < F.size("levels"))
    runs = stored(
        texts.withColumn("levels", levels)
        .select("conv_id", "source", F.explode(F.flatten(F.transform(fitting, runs_of))).alias("run"))
        .select("conv_id", "source", "run.*"),
        "spoken-runs",
    )
    # Fewer than 2^(top + 1) lengths for each head.
    heads = asked.groupBy("conv_id", "top", F.col("head").alias("hash")).agg(F.collect_set("length").alias("lengths"))
    begun = (
        runs.where("starts").join(heads, ["conv_id", "top", "hash"])
        .select("conv_id", "source", "top", F.col("hash").alias("head"), "place", F.explode("lengths").alias("length"))
        .withColumn("place", F.col("place") + F.col("length") - F.pow(F.lit(2), "top").cast("int"))
    )
    closed = runs.where("ends").select("conv_id", "source", "top", "place", F.col("hash").alias("tail"))
    found = begun.join(closed, ["conv_id", "source", "top", "place"]).groupBy("conv_id", "length", "head", "tail").agg(F.min("source").alias("source"))
    return asked.join(found, ["conv_id", "length", "head", "tail"]).select("conv_id", "passage", "source")


def _climb(rows: DataFrame, settled: list[DataFrame]) -> DataFrame:
    """``rows``, each moved on from the turn ``up`` to where that one has got.

    ``total`` adds up the amounts on the way and ``thread`` becomes that of ``up``.
    ``settled`` holds rows that have no turn above them any more.
    """
    names = ["conv_id", "turn", "up", "total", "thread"]
    reached = reduce(DataFrame.union, [part.select(names) for part in (rows, *settled)])
    above = reached.toDF("conv_id", "up", "next", "more", "top")
    return rows.join(above, ["conv_id", "up"]).drop("up", "thread").withColumn("total", F.col("total") + F.col("more")).drop(
        "more"
    ).withColumnsRenamed({"next": "up", "top": "thread"})


def reply_order(links: DataFrame) -> DataFrame:
    """Place of every turn in its conversation when each reply follows what it answers.

    ``links`` has one row for each ``conv_id`` and ``turn``, and ``reply_to``, a lower
    turn. Returns ``conv_id``, ``turn``, ``thread`` (the turn where its chain of replies
    begins), ``depth`` (replies from there) and ``position`` (from 0: a turn, then each
    reply to it with all that follows from that reply, by turn number). A turn that
    answers none of the rows begins a thread. Each round doubles the distance looked
    up, so a chain of n replies takes about log n rounds, and a turn takes part only
    until it has reached the start of its thread.
    """
    there = links.select("conv_id", F.col("turn").alias("reply_to"), F.lit(True).alias("there"))
    nodes = stored(
        links.join(there, ["conv_id", "reply_to"], "left").select("conv_id", "turn", F.when(F.col("there"), F.col("reply_to")).alias("parent")),
        "turn-parents",
    )
    one = F.lit(1).cast("long")
    rows = nodes.select(
        "conv_id", "turn", F.col("parent").alias("up"), F.when(F.col("parent").isNotNull(), one).otherwise(0).alias("total"),
        F.coalesce("parent", "turn").alias("thread"), one.alias("size"),
    )
    settled, following = [rows.where("up is null")], []
    rows = rows.where("up is not null")
    while not rows.isEmpty():
        following.append(stored(rows.groupBy("conv_id", F.col("up").alias("turn")).agg(F.sum("size").alias("below")), "turns-below"))
        grown = rows.join(following[-1], ["conv_id", "turn"], "left").withColumn("size", F.col("size") + F.coalesce("below", F.lit(0))).drop("below")
        moved = stored(_climb(grown, settled), "turn-threads")
        settled.append(moved.where("up is null"))
        rows = moved.where("up is not null")
    threads = reduce(DataFrame.unionByName, settled).select("conv_id", "turn", "thread", F.col("total").alias("depth"))

    sizes = nodes.withColumn("size", one)
    if following:
        below = reduce(DataFrame.union, following).groupBy("conv_id", "turn").agg(F.sum("below").alias("below"))
        sizes = nodes.join(below, ["conv_id", "turn"], "left").withColumn("size", one + F.coalesce("below", F.lit(0)))
    earlier = Window.partitionBy("conv_id", "parent").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    places = stored(
        sizes.select(
            "conv_id", "turn", F.col("parent").alias("up"),
            (F.col("parent").isNotNull().cast("long") + F.coalesce(F.sum("size").over(earlier), F.lit(0))).alias("total"), F.col("turn").alias("thread"),
        ),
        "turn-places",
    )
    settled, rows = [places.where("up is null")], places.where("up is not null")
    while not rows.isEmpty():
        moved = stored(_climb(rows, settled), "turn-places")
        settled.append(moved.where("up is null"))
        rows = moved.where("up is not null")
    positions = reduce(DataFrame.unionByName, settled).select("conv_id", "turn", F.col("total").alias("position"))
    return threads.join(positions, ["conv_id", "turn"])


def link_quotations(turns: DataFrame) -> DataFrame:
    """Link every turn to the one it answers and strip its quotations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns one row for
    each turn: ``conv_id``, ``turn``, ``role``, ``text`` without quoted lines,
    ``quotes`` (number of quoted lines with words), ``reply_to``, ``quoted`` (whether a
    quotation named it), and ``thread``, ``depth`` and ``position`` as in ``reply_order``,
    null without conv_id or turn.

    ``reply_to`` is the turn that first said a quoted passage, as whole lines or
    sentences; of several, the one of the lowest level and of these the latest. Where no
    passage of a level is found, its single lines are looked for, as someone may have left
    lines out. Without a found quotation it is the number before, null for turn 0.

    A null text counts as empty. Rows that repeat a turn number each stay and share a
    position, and quotations of either find that number.
    """
    lines = F.split(F.coalesce(F.col("text"), F.lit("")), "\n")
    levels = F.transform(
        lines, lambda line: F.struct(quote_level(line).alias("level"), normalised(line).alias("words"), line.alias("line"))
    )
    own = F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["line"]), "\n")
    opening = F.filter(
        F.transform("lines", lambda x, i: F.when((i == 0) | (x["level"] != F.get("lines", i - 1)["level"]), i)), lambda i: i.isNotNull()
    )

    def passage(start: Column, i: Column) -> Column:
        end = F.coalesce(F.get("opening", i + 1), F.size("lines"))
        words = F.transform(F.slice("lines", start + 1, end - start), lambda x: x["words"])
        return F.struct(
            F.get("lines", start)["level"].alias("level"), F.array_join(F.filter(words, lambda w: w != ""), " ").alias("words"), F.lit(1).alias("whole")
        )

    parsed = stored(
        turns.select("conv_id", "turn", "role", levels.alias("lines")).withColumn("opening", opening).select(
            "conv_id",
            "turn",
            "role",
            F.btrim(own, F.lit("\n")).alias("text"),
            F.filter("lines", lambda x: (x["level"] > 0) & (x["words"] != "")).alias("quoted_lines"),
            F.filter(F.transform("opening", passage), lambda x: (x["level"] > 0) & (x["words"] != "")).alias("passages"),
        ),
        "parsed-turns",
    )
    single = F.transform("quoted_lines", lambda x: F.struct(x["level"].alias("level"), x["words"].alias("words"), F.lit(0).alias("whole")))
    asked = (
        parsed.where("conv_id is not null and turn is not null")
        .select("conv_id", F.col("turn").alias("by"), F.explode(F.concat("passages", single)).alias("q"))
        .groupBy("conv_id", "by", "q.level", F.col("q.words").alias("passage"))
        .agg(F.max("q.whole").alias("whole"))
    )
    units = F.filter(F.transform(F.split("text", _UNIT_END), normalised), lambda unit: unit != "")
    said = parsed.where("conv_id is not null and turn is not null").select("conv_id", "turn", units.alias("units")).where(F.size("units") > 0)
    origin = stored(
        asked.join(first_speakers(said, asked.select("conv_id", "passage")), ["conv_id", "passage"])
        .where("source < by")
        .groupBy("conv_id", F.col("by").alias("turn"))
        .agg(F.max(F.struct((-F.col("level")).alias("near"), "whole", "source")).alias("best"))
        .select("conv_id", "turn", F.col("best.source").alias("found")),
        "quoted-turns",
    )
    before = F.when(F.col("turn") > 0, F.col("turn") - 1)
    numbers = turns.where("conv_id is not null and turn is not null").select("conv_id", "turn").distinct()
    order = reply_order(numbers.join(origin, ["conv_id", "turn"], "left").select("conv_id", "turn", F.coalesce("found", before).alias("reply_to")))
    return parsed.join(origin, ["conv_id", "turn"], "left").join(order, ["conv_id", "turn"], "left").select(
        "conv_id", "turn", "role", "text", F.size("quoted_lines").cast("long").alias("quotes"),
        F.coalesce("found", before).alias("reply_to"), F.col("found").isNotNull().alias("quoted"),
        "thread", "depth", "position",
    )
