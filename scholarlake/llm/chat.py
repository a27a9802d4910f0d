"""Training examples from conversations, one per assistant turn.

Every assistant turn becomes an example of its own: all turns before it are
context, and only the reply itself is trainable. A conversation that ends with
another role gives one more example, of all its turns and with nothing to
train on, so no turn is lost.

A turn is written as ::

    <turn role>
    text
    </turn>

A text that holds ``<turn`` or ``</turn`` gets a backslash before it, and one
backslash there is taken away when the text is read back. Real marks always
follow a line break, so no text can forge one, and all other texts, those with
backslashes included, stay as they are.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "\n</turn>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"(</?turn)", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(</?turn)", "$1")


def format_turn(role: Column, text: Column) -> Column:
    """One marked turn; a role is URL-encoded, so it may be any text."""
    return F.concat(F.lit("<turn "), F.url_encode(role), F.lit(">\n"), escape(text), F.lit(END))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns that a formatted text was made from."""
    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        return F.struct(F.url_decode(F.regexp_extract(head, "^<turn (.*)>$", 1)).alias("role"),
                        unescape(F.substr(part, F.length(head) + 2)).alias("text"))
    return F.transform(F.filter(F.split(formatted, END), lambda part: part != ""), turn)


def trained_text(formatted: Column, start: Column, length: Column) -> Column:
    """The text under an example's loss mask, as it stood in the conversation."""
    return unescape(F.substr(formatted, start + 1, length))


def training_examples(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                      text_col: str = "text") -> DataFrame:
    """(conversation id, example, text, loss_start, loss_chars, whole), one row per example.

    ``example`` counts from 1; ``loss_start`` and ``loss_chars`` delimit the
    trainable reply in code points; ``whole`` marks the example that holds
    every turn. Null texts and roles count as empty. Turns sort by number
    (null first), then role, then text; repeated rows are turns of their own.
    Rows without a conversation id form one conversation. An empty table gives
    no examples. An example is one row with all its context, so a conversation
    must fit in a task.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                    F.coalesce(text_col, F.lit("")).alias("text"))
    talks = turns.groupBy(F.col(conv_col).alias("conv")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    n = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), n), lambda i: (F.get("turns", i - 1)["role"] == TRAINED_ROLE) | (i == n))
    talks = talks.withColumn("parts", F.transform("turns", lambda t: format_turn(t["role"], t["text"])))
    last = F.get("turns", F.col("end") - 1)
    reply = F.when(last["role"] == TRAINED_ROLE, F.length(escape(last["text"]))).otherwise(0)
    examples = talks.select("conv", "turns", "parts", F.posexplode(ends).alias("at", "end"))
    return (examples.select("conv", (F.col("at") + 1).alias("example"), (F.col("end") == n).alias("whole"),
                            F.array_join(F.slice("parts", F.lit(1), F.col("end")), "").alias("text"),
                            reply.alias("loss_chars"))
            .select(F.col("conv").alias(conv_col), "example", "text",
                    (F.length("text") - len(END) - F.col("loss_chars")).alias("loss_start"), "loss_chars", "whole"))


def read_back(examples: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Per conversation what its examples hold: turns, trainable text and formatted length.

    ``turns`` lists (role, text) of every turn and ``trained`` the text under
    every loss mask, in order.
    """
    reply = F.struct("example", trained_text(F.col("text"), F.col("loss_start"), F.col("loss_chars")).alias("reply"))
    seen = examples.select(F.col(conv_col).alias("conv"), reply.alias("reply"), F.length("text").alias("chars"),
                           F.when(F.col("whole"), read_turns(F.col("text"))).alias("turns"))
    return seen.groupBy(F.col("conv").alias(conv_col)).agg(
        F.flatten(F.collect_list("turns")).alias("turns"),
        F.transform(F.array_sort(F.collect_list("reply")), lambda r: r["reply"]).alias("trained"),
        F.sum("chars").alias("formatted_chars"))
