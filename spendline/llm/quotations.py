"""Turning mail and forum messages into chats by what they quote. Built-in functions only.

Archives often lack reply headers, but a reply quotes what it answers. Quotations are hashed and joined to the
messages that wrote them. The links give the order of turns, and the quotations themselves can then go.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendline.llm.workspace import CheckpointFn, keep, working_tables
from spendline.operators.frames import prepare_skew_join, union_all, with_fields
from spendline.operators.ordering import with_row_numbers

CHATML_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

_QUOTE_PREFIX_PATTERN = r"^[ \t>]*"
_ATTRIBUTION_PATTERN = r"\b(wrote|writes):\s*$"
_SENTENCE_END_PATTERN = r"(?<=[.!?]) "
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_SHINGLE_WORDS = 4
# A shorter match is too common to count unless something else singles out its writer.
_MIN_MATCH_CHARS = 24
# The ways to match a quote, from the weakest evidence to the strongest.
_SHINGLES, _PASSAGES, _WHOLE = range(3)


def _parse_lines(text: Column) -> Column:
    """Each line as written, its quote ``level`` and its ``body`` without the markers."""

    def parse(line: Column) -> Column:
        markers = F.regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0)
        level = F.regexp_count(markers, F.lit(">"))
        body = F.substr(line, F.length(markers) + 1)
        return F.struct(line.alias("written"), level.alias("level"), body.alias("body"))

    return F.transform(
        F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n"), parse
    )


def _drop_attributions(lines: Column) -> Column:
    """Drop the lines such as "Kim wrote:" that introduce a deeper quotation, directly or after a blank line."""

    def is_content(line: Column, number: Column) -> Column:
        following = F.get(
            lines, number + 1 + (F.get(lines, number + 1)["body"] == "").cast("int")
        )
        return ~(
            (F.coalesce(following["level"], F.lit(0)) > line["level"])
            & line["body"].rlike(_ATTRIBUTION_PATTERN)
        )

    return F.filter(lines, is_content)


def _group_paragraphs(lines: Column) -> Column:
    """The runs of non-blank lines at one level, lower-cased and with single spaces, so that rewrapping is undone."""

    def continued(line: Column, number: Column) -> Column:
        continues = (line["level"] == F.get(lines, number - 1)["level"]) & (
            line["body"] != ""
        )
        opening = F.concat(F.lit("\n"), line["level"].cast("string"), F.lit(" "))
        return F.concat(F.when(continues, " ").otherwise(opening), line["body"])

    def parse(paragraph: Column) -> Column:
        words = F.substr(paragraph, F.instr(paragraph, " "))
        level = F.substring_index(paragraph, " ", 1).try_cast("int")
        plain = F.trim(F.regexp_replace(F.lower(words), r"\s{2,}|[\t-\r]", " "))
        return F.struct(level.alias("level"), plain.alias("text"))

    return F.transform(
        F.split(F.array_join(F.transform(lines, continued), ""), "\n"), parse
    )


def _hash_quote_levels(paragraphs: Column) -> Column:
    """Each ``level`` that has any text, shallowest first, with the ``hash`` of all its text."""

    def hashed(level: Column) -> Column:
        text = F.array_join(
            F.filter(paragraphs, lambda paragraph: paragraph["level"] == level)["text"],
            " ",
        )
        return F.struct(level.alias("level"), F.xxhash64(text).alias("hash"))

    return F.transform(F.sort_array(F.array_distinct(paragraphs["level"])), hashed)


def _part_struct(paragraph: Column, content: Column, chars: Column) -> Column:
    return F.struct(
        paragraph["level"].alias("level"),
        F.xxhash64(content).alias("hash"),
        chars.alias("chars"),
    )


def _extract_passages(paragraphs: Column) -> Column:
    """The ``level``, ``hash`` and ``chars`` of each sentence, and of each paragraph, which adds no characters."""

    def hashed(paragraph: Column) -> Column:
        sentences = F.transform(
            F.split(paragraph["text"], _SENTENCE_END_PATTERN),
            lambda s: _part_struct(paragraph, s, F.length(s)),
        )
        return F.array_append(
            sentences,
            _part_struct(paragraph, F.concat(paragraph["text"], F.lit("\n")), F.lit(0)),
        )

    return F.flatten(F.transform(paragraphs, hashed))


def _tokenize_paragraph(level: Column, text: Column) -> Column:
    words = F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)
    return F.struct(
        level.alias("level"), words.alias("words"), F.length(text).alias("chars")
    )


def _extract_shingles(paragraph: Column, width: Column) -> Column:
    """Every run of ``width`` words as a part with an even share of the paragraph's characters."""
    words = paragraph["words"]
    count = F.greatest(F.size(words) - width + 1, F.lit(0))
    chars = F.try_divide(paragraph["chars"], count).cast("int")
    return F.transform(
        F.slice(words, 1, count),
        lambda _, at: _part_struct(paragraph, F.slice(words, at + 1, width), chars),
    )


def _with_paragraphs(messages: DataFrame) -> DataFrame:
    rows = with_fields(
        messages,
        F.struct(_parse_lines(F.coalesce("text", F.lit(""))).alias("all_lines")),
    )
    rows = with_fields(
        rows, F.struct(_drop_attributions(F.col("all_lines")).alias("lines"))
    )
    paragraphs = F.filter(
        _group_paragraphs(F.col("lines")), lambda paragraph: paragraph["text"] != ""
    )
    return with_fields(rows, F.struct(paragraphs.alias("paragraphs")))


def _parse_messages(messages: DataFrame) -> DataFrame:
    """One row per id, with the author's own ``text``, the ``levels`` and their ``passages``.

    ``message`` is the time and the id, by which messages are both ordered and named.
    """
    rows = _with_paragraphs(messages)
    own_lines = F.filter("lines", lambda line: line["level"] == 0)["written"]
    own_text = F.btrim(F.array_join(own_lines, "\n"), F.lit("\n")).alias("text")
    hashes = _hash_quote_levels(F.col("paragraphs")).alias("levels"), _extract_passages(
        F.col("paragraphs")
    ).alias("passages")
    rows = with_fields(
        rows,
        F.struct(F.struct("sent", "thread", "role", own_text, *hashes).alias("fields")),
    )
    earliest = (
        rows.groupBy("id").agg(F.min("fields").alias("fields")).select("id", "fields.*")
    )
    return earliest.withColumn("message", F.struct("sent", "id"))


def _at_level(items: Column | str, level: Column | int) -> Column:
    return F.filter(items, lambda item: item["level"] == level)


def _context_hashes(level: Column) -> Column:
    """Hashes of the text at ``level`` with ever more of the levels below it. The last says that there are no more."""
    below = F.filter("levels", lambda each: each["level"] >= level)
    history = F.transform(
        below, lambda each: F.xxhash64(each["level"] - level, each["hash"])
    )
    ended = F.array_append(history, F.lit(0).cast("long"))
    return F.transform(
        ended, lambda _, number: F.xxhash64(F.slice(ended, 1, number + 1), "thread")
    )


def _match_full_quotes(
    quoting: DataFrame, parsed: DataFrame, save: CheckpointFn
) -> tuple[DataFrame, DataFrame]:
    """The quotes of whole messages, with as much ``context`` as they have, and the messages that hold them."""
    histories = F.posexplode(_context_hashes(F.col("level"))).alias("context", "quote")
    quotes = quoting.select("reply", "level", histories, F.lit(1).alias("size"))
    written = parsed.select(
        F.col("message").alias("parent"),
        "role",
        F.explode(_context_hashes(F.lit(0))).alias("quote"),
    )
    holders = written.join(quotes, "quote", "semi")
    return quotes, save(
        holders.selectExpr("*", "1L AS held", "true AS telling", "quote AS key")
    )


def _expand_with_context(parts: DataFrame) -> DataFrame:
    """Each part by itself, and once more bound to the text that it ``answers``, if any."""
    contexts = F.explode(F.sequence(F.lit(0), F.size("answers")))
    bound = F.xxhash64(
        "hash", "thread", F.when(F.col("context") == 1, F.col("answers"))
    )
    return (
        parts.withColumn("context", contexts)
        .withColumn("hash", bound)
        .drop("thread", "answers")
    )


def _match_partial_quotes(
    quoting: DataFrame, writing: DataFrame, parts: str, save: CheckpointFn
) -> tuple[DataFrame, DataFrame]:
    """The quotes as sets of ``parts``, and the messages that may be their source with the characters that they hold.

    Whoever holds all of a quote holds its rarest part, so all writers of that part are tried, and the earliest of
    each other part. Quotes with the same known parts are tried together, so a common passage is not joined to itself.
    """
    level = F.col("level")
    quoted = quoting.withColumn(parts, _at_level(parts, level))
    size = F.aggregate(
        F.col(parts)["chars"], F.lit(0), lambda total, chars: total + chars
    )
    quoted = with_fields(
        quoted,
        F.struct(
            size.alias("size"), _at_level("levels", level + 1)["hash"].alias("answers")
        ),
    )
    asked = save(quoted.select("reply", "thread", "size", "answers", F.inline(parts)))
    written = writing.withColumn("answers", _at_level("levels", 1)["hash"]).select(
        F.col("message").alias("parent"),
        "role",
        "thread",
        "answers",
        F.inline(_at_level(parts, 0)),
    )
    written = save(
        _expand_with_context(written.join(asked, "hash", "semi"))
        .select("hash", "parent", "role")
        .distinct()
    )
    writers = written.groupBy("hash").agg(
        F.count("*").alias("writers"), F.min("parent").alias("parent")
    )
    quotes = save(
        _expand_with_context(asked)
        .join(prepare_skew_join(writers), "hash")
        .groupBy("reply", "level", "context", "size")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("writers", "hash", "chars", "parent"))
            ).alias("known")
        )
        .withColumn("quote", F.xxhash64("known.hash", "known.chars"))
    )
    distinct = quotes.select("quote", "known").dropDuplicates(["quote"])
    rarest = F.get(F.filter("known", lambda part: part["chars"] > 0), 0)["hash"]
    of_rarest = distinct.select("quote", rarest.alias("hash")).join(written, "hash")
    earliest = distinct.select("quote", F.explode("known.parent").alias("parent"))
    candidates = earliest.unionByName(of_rarest.select("quote", "parent")).distinct()
    holders = (
        candidates.join(
            distinct.select("quote", F.inline("known")).drop("parent"), "quote"
        )
        .join(written, ["hash", "parent"])
        .groupBy("quote", "parent", "role")
        .agg(
            F.sum("chars").alias("held"), (F.min("chars") == 0).alias("whole_paragraph")
        )
        .withColumn(
            "telling", F.col("whole_paragraph") | (F.col("held") >= _MIN_MATCH_CHARS)
        )
    )
    return quotes.drop("known"), save(
        holders.withColumn("key", F.xxhash64("quote", "held", "telling"))
    )


def _match_shingles(
    quoting: DataFrame, parsed: DataFrame, messages: DataFrame, save: CheckpointFn
) -> tuple[DataFrame, DataFrame]:
    """``_match_parts`` on runs of words. A quoted paragraph shorter than a shingle is looked for as a whole.

    Quoted text is most of an archive and is not saved, so the replies that need it are parsed again.
    """

    def width(paragraph: Column) -> Column:
        return F.least(F.size(paragraph["words"]), F.lit(_SHINGLE_WORDS))

    quoting = quoting.withColumn("id", F.col("reply.id"))
    worded = F.transform(
        "paragraphs",
        lambda paragraph: _tokenize_paragraph(paragraph["level"], paragraph["text"]),
    )
    texts = _with_paragraphs(messages.join(quoting, "id", "semi"))
    texts = texts.select(
        "id",
        _hash_quote_levels(F.col("paragraphs")).alias("levels"),
        worded.alias("worded"),
    )
    quoting = quoting.join(
        texts.groupBy("id", "levels").agg(F.min("worded").alias("worded")),
        ["id", "levels"],
    )
    quoting = save(quoting.withColumn("worded", _at_level("worded", F.col("level"))))
    widths = [
        row[0]
        for row in quoting.select(F.explode(F.transform("worded", width)))
        .distinct()
        .collect()
        if row[0]
    ]
    quoted = F.flatten(
        F.transform(
            "worded", lambda paragraph: _extract_shingles(paragraph, width(paragraph))
        )
    )
    writing = with_fields(
        parsed, F.struct(_tokenize_paragraph(F.lit(0), F.col("text")).alias("worded"))
    )
    written = F.flatten(
        F.transform(
            F.lit(widths).cast("array<int>"),
            lambda each: _extract_shingles(F.col("worded"), each),
        )
    )
    return _match_partial_quotes(
        quoting.withColumn("parts", quoted),
        writing.withColumn("parts", written),
        "parts",
        save,
    )


def _score_matches(quotes: DataFrame, holders: DataFrame, method: int) -> DataFrame:
    """Each reply's ``claim`` on the ``key`` of some holders that fit it equally well. The greatest claim is best."""
    groups = holders.groupBy("quote", "key", "held", "telling").agg(
        F.min("parent").alias("first")
    )
    later = holders.join(
        prepare_skew_join(groups.select("key", "first")), "key"
    ).filter("parent > first")
    groups = groups.join(
        later.groupBy("key").agg(F.min("parent").alias("second")), "key", "left"
    )
    fits = quotes.join(groups, "quote").filter("first < reply")
    fits = fits.selectExpr(
        "*", "held = size AS complete", "second IS NULL OR second >= reply AS single"
    )
    convincing = F.expr("2 * held >= size AND (telling OR single OR context > 0)")
    fits = fits.filter(
        convincing if method == _SHINGLES else convincing | F.col("telling")
    )
    merit = (
        (-F.col("level")).alias("height"),
        "complete",
        F.lit(method).alias("method"),
        "held",
        "context",
    )
    return fits.select(
        "reply",
        "level",
        F.struct(*merit, "telling", "first", "key", "single").alias("claim"),
    )


def _filter_unresolved_quotes(quoting: DataFrame, claims: DataFrame) -> DataFrame:
    """The quotes shallower than any of their reply's that was found in full or in just one message."""
    settled = (
        claims.filter("claim.complete OR claim.single")
        .groupBy("reply")
        .agg(F.min("level").alias("settled"))
    )
    return (
        quoting.join(settled, "reply", "left")
        .filter("settled IS NULL OR level < settled")
        .drop("settled")
    )


def _resolve_ambiguous_parents(
    replies: DataFrame, holders: DataFrame, save: CheckpointFn
) -> DataFrame:
    """A ``parent`` for each ``reply`` whose ``key`` has several holders, without pairing all with all.

    In order of time, runs of holders and runs of replies alternate. Each run of replies is paired with the run
    before it, last with last, and replies that are left over go to its first holder. Holders in the role that all
    the replies have are passed over if every reply can do without them.
    """
    one_role = F.when(F.min(F.struct("role")) == F.max(F.struct("role")), F.min("role"))
    asking = replies.groupBy("key").agg(
        one_role.alias("asking"), F.min("reply").alias("first_reply")
    )
    holders = holders.join(prepare_skew_join(asking), "key").selectExpr(
        "*", "(role = asking) IS TRUE AS own"
    )
    spared = (
        holders.filter("NOT own AND parent < first_reply")
        .selectExpr("key", "true AS own")
        .distinct()
    )
    holders = holders.join(prepare_skew_join(spared), ["key", "own"], "anti")
    events = holders.selectExpr("key", "parent AS message", "true AS holds")
    events = save(
        events.unionByName(
            replies.selectExpr("key", "reply AS message", "false AS holds")
        )
    )
    events = save(with_row_numbers(events, ["key"], ["message", "holds"], "position"))
    events = with_row_numbers(events, ["key", "holds"], ["position"], "number")
    events = save(events.withColumn("run", F.col("position") - F.col("number")))
    holding = events.filter("holds")
    replying = events.filter("NOT holds")
    spans = holding.groupBy("key", "run").agg(
        F.min("number").alias("first"), F.max("number").alias("last")
    )
    runs = replying.groupBy("key", "run").agg(F.max("number").alias("last_reply"))
    runs = runs.join(spans.selectExpr("key", "last AS run", "first"), ["key", "run"])
    return (
        replying.join(prepare_skew_join(runs), ["key", "run"])
        .selectExpr(
            "key",
            "message AS reply",
            "greatest(first, run - (last_reply - number)) AS number",
        )
        .join(holding, ["key", "number"])
        .selectExpr("reply", "message AS parent")
    )


def _find_parents(
    parsed: DataFrame, messages: DataFrame, save: CheckpointFn
) -> DataFrame:
    """Each ``reply`` with its ``parent``, both as time and id. Each method takes the quotes that are still open."""
    # Level 1 is tried even when it is empty, since a parent may have no text of its own.
    levels = F.explode(
        F.array_union(F.array(F.lit(1)), F.array_remove("levels.level", 0))
    ).alias("level")
    replies = parsed.filter(F.array_max("levels.level") > 0).withColumnRenamed(
        "message", "reply"
    )
    quoting = replies.select("reply", "thread", "levels", levels)
    methods = {
        _WHOLE: lambda rows: _match_full_quotes(rows, parsed, save),
        _PASSAGES: lambda rows: _match_partial_quotes(
            rows.join(replies.select("reply", "passages"), "reply"),
            parsed,
            "passages",
            save,
        ),
        _SHINGLES: lambda rows: _match_shingles(rows, parsed, messages, save),
    }
    claims, holders = [], []
    for method, match in methods.items():
        quotes, found = match(quoting)
        holders.append(found.select("key", "parent", "role"))
        claims.append(save(_score_matches(quotes, found, method)))
        quoting = save(_filter_unresolved_quotes(quoting, claims[-1]))
        if quoting.isEmpty():
            break
    best = save(
        union_all(claims)
        .groupBy("reply")
        .agg(F.max("claim").alias("claim"))
        .select("reply", "claim.*")
    )
    contested = best.filter("NOT single").select("key").distinct()
    parents = best.join(prepare_skew_join(contested), "key", "anti").selectExpr(
        "reply", "first AS parent"
    )
    if contested.isEmpty():
        return parents
    rivals = (
        best.join(prepare_skew_join(contested), "key", "semi")
        .join(replies, "reply")
        .select("key", "reply", "role")
    )
    return parents.unionByName(
        _resolve_ambiguous_parents(save(rivals), union_all(holders), save)
    )


def _build_reply_chains(
    parsed: DataFrame, parents: DataFrame, save: CheckpointFn
) -> DataFrame:
    """Each message's ``turn`` in its chain of first replies, and the chain's ``head``.

    Every pass doubles how far a message has looked back, so a chain of ``n`` takes ``log2(n)`` joins.
    """
    first_replies = parents.groupBy("parent").agg(F.min("reply")["id"].alias("id"))
    follows = F.col("follows").isNotNull()
    state = save(
        parsed.select("id")
        .join(
            parents.select("reply.id", F.col("parent.id").alias("parent_id")),
            "id",
            "left",
        )
        .join(first_replies.select("id", F.lit(True).alias("follows")), "id", "left")
        .select(
            "id",
            "parent_id",
            F.when(follows, F.col("parent_id")).otherwise(F.col("id")).alias("head"),
            F.col("parent_id").isNotNull().cast("long").alias("turn"),
            follows.alias("open"),
        )
    )
    while not state.filter("open").isEmpty():
        ahead = state.select(
            F.col("id").alias("head"), F.struct("head", "turn", "open").alias("ahead")
        )
        reached = state.filter("open").join(ahead, "head")
        jumped = reached.selectExpr(
            "id", "parent_id", "ahead.head", "turn + ahead.turn AS turn", "ahead.open"
        )
        state = save(jumped.unionByName(state.filter("NOT open")))
    return state.drop("open")


def link_by_quotation(
    messages: DataFrame,
    id_column: str = "message_id",
    sent_column: str = "sent",
    role_column: str = "role",
    text_column: str = "text",
    thread_column: str | None = None,
) -> DataFrame:
    """The turns of all conversations: ``conversation_id``, ``turn``, ``message_id``, ``parent_id``, ``role``, ``text``.

    A line's quote level is its number of leading ``>``. A reply's parent is an earlier message, within the same
    ``thread_column`` if one is named, that it quotes at the shallowest level with any match, so it falls back on an
    ancestor when its parent is missing. Best is a message whose own text is the whole quote, and among those the one
    whose quotations agree furthest with the reply's deeper levels. Next is one that holds all quoted passages. If
    none does, the one that holds most is taken from the writers of the rarest passage and the earliest of each other.

    A quote that no sentences settle, such as a line cut in mid-sentence, is matched by its runs of four words, of
    which the parent must hold half. A match of under 24 characters that is not a whole paragraph of the parent must be
    half of the quote too, and either have a single earlier writer or be confirmed by the next level of the quote.

    Messages that fit equally well, such as a repeated prompt, share out the replies: those sent in a row are paired in
    order with the latest copies before them. Copies in the replies' own role give way to the others.

    A message's first reply continues its conversation, which has the id of the message that began it. Any further
    reply begins another, with the parent repeated as turn 0. So each turn answers the one before, and the result is
    at most twice the input however the thread branches. The text has no quotations and no attribution lines.

    Messages are ordered by time, null first, and then by id. A null text is empty, and a message that quotes nothing
    known begins a conversation. Of rows with one id the earliest counts. Rows without an id are not listed, and other
    columns are ignored.
    """
    thread = F.lit(0) if thread_column is None else F.col(thread_column)
    named = messages.select(id_column, sent_column, role_column, text_column, thread)
    named = named.toDF("id", "sent", "role", "text", "thread").filter("id IS NOT NULL")
    with working_tables(messages.sparkSession, "quotations") as save:
        parsed = save(_parse_messages(named))
        chained = _build_reply_chains(
            parsed, save(_find_parents(parsed, named, save)), save
        )
        branches = chained.filter("id = head AND turn = 1").selectExpr(
            "parent_id AS id", "head", "0L AS turn"
        )
        turns = chained.unionByName(branches, allowMissingColumns=True).join(
            parsed, "id"
        )
        columns = (
            "head AS conversation_id",
            "turn",
            "id AS message_id",
            "parent_id",
            "role",
            "text",
        )
        return keep(turns.selectExpr(*columns), "turns")


def format_chats(
    turns: DataFrame, max_turns: int = 1024, template: str = CHATML_TEMPLATE
) -> DataFrame:
    """One row per conversation with its ``messages`` in order, and as one ``chat`` text, by default in ChatML.

    A conversation continues in another ``part`` after every ``max_turns`` turns, so no row is unbounded. The template
    takes the role, which is ``unknown`` where null, and the text.
    """
    messages = F.sort_array(
        F.collect_list(F.struct("turn", "message_id", "role", "text"))
    )
    rendered = F.transform(
        "messages",
        lambda turn: F.format_string(
            template, F.coalesce(turn["role"], F.lit("unknown")), turn["text"]
        ),
    )
    parts = turns.groupBy(
        "conversation_id", F.floor(F.col("turn") / max_turns).alias("part")
    )
    return parts.agg(messages.alias("messages")).withColumn(
        "chat", F.array_join(rendered, "")
    )
