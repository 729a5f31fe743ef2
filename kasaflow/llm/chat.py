"""Chat formatting from a declarative template, in DataFrame functions only.

A finite-state machine reads the roles of a conversation in turn order.  Its
transitions say which role may follow which; each turn becomes three
segments (opening mark, text, closing mark), and each segment says whether
its characters count for the training loss.

Control strings inside texts are escaped so that marks in the formatted text
are always the template's own: ``<|`` gets a backslash after its ``<`` (and
one more where backslashes already stand there), which
:func:`unescape` takes back.  Roles are percent-encoded where they hold
anything but letters, digits and ``.-*_``.

Defined results: NULL texts and roles are empty.  Turns are ordered by number
(NULL last), then role and text; repeated rows stay.  A turn that its state
does not allow is formatted all the same and counted in ``n_misplaced``.  A
conversation is one training example and hence one row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around each turn, the roles whose text is learned, and the turn order.

    ``follows`` maps a state to the roles it allows; the state after a turn is
    its role, and ``start`` is the state before the first one.
    """

    open_turn: str = "<|im_start|>"
    after_role: str = "\n"
    close_turn: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    start: str = "start"
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    ends: tuple[str, ...] = ("assistant",)


CHATML = ChatTemplate()


def escape(text: Column) -> Column:
    """``text`` without any ``<|``, reversibly."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undoes :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_chats(conversations: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """One row per ``conv_id`` from rows of ``conv_id``, ``turn``, ``role``, ``text``.

    ``segments`` (array of ``text``, ``loss``) joined give ``formatted``;
    ``n_misplaced`` counts turns out of order, and ``complete`` says whether
    the last turn may end a conversation.
    """
    allowed = F.array(*[F.struct(F.lit(state).alias("state"), F.lit(role).alias("role"))
                        for state, roles in template.follows.items() for role in roles])
    learned = F.array(*[F.lit(r) for r in template.learned])
    ends = F.array(*[F.lit(r) for r in template.ends])

    turn = F.struct(F.col("turn").isNull().alias("unnumbered"), F.col("turn").alias("turn"),
                    F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def move(state: Column, t: Column) -> Column:
        fits = F.array_contains(allowed, F.struct(state["role"].alias("state"), t["role"].alias("role")))
        return F.struct(t["role"].alias("role"), (state["misplaced"] + F.when(fits, 0).otherwise(1)).alias("misplaced"))

    def segments(t: Column) -> Column:
        mark = lambda text: F.struct(text.alias("text"), F.lit(False).alias("loss"))
        return F.array(
            mark(F.concat(F.lit(template.open_turn), F.url_encode(t["role"]), F.lit(template.after_role))),
            F.struct(escape(t["text"]).alias("text"), F.array_contains(learned, t["role"]).alias("loss")),
            mark(F.lit(template.close_turn)))

    final = F.aggregate("turns", F.struct(F.lit(template.start).alias("role"), F.lit(0).alias("misplaced")), move)
    return (chats.select("conv_id", final.alias("final"), F.flatten(F.transform("turns", segments)).alias("segments"))
            .select("conv_id", "segments",
                    F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
                    F.col("final.misplaced").alias("n_misplaced"),
                    F.array_contains(ends, F.col("final.role")).alias("complete")))


def read_turns(formatted: Column | str, template: ChatTemplate = CHATML) -> Column:
    """The turns (array of ``role``, ``text``) that a formatted conversation holds."""
    quoted = lambda mark: r"\Q" + mark + r"\E"
    pieces = F.split(formatted, quoted(template.close_turn))
    turns = F.slice(pieces, 1, F.size(pieces) - 1)  # nothing stands behind the last mark

    def read(piece: Column) -> Column:
        body = F.substring(piece, F.lit(len(template.open_turn) + 1), F.length(piece))
        cut = F.instr(body, template.after_role)
        return F.struct(F.url_decode(F.substring(body, F.lit(1), cut - 1)).alias("role"),
                        unescape(F.substring(body, cut + len(template.after_role), F.length(body))).alias("text"))

    return F.transform(turns, read)


def learned_text(segments: Column | str) -> Column:
    """All text under the loss mask as it was before formatting."""
    kept = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(kept, lambda s: unescape(s["text"])), "")
