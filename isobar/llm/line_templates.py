"""Lines that recur across documents as one template with variable fields.

A tree of fixed depth sorts the lines: first by their number of tokens, then by
their leading token, where a token with a digit counts as a variable. What
follows is cut into fields, of one or two tokens in a short line. Lines of one
leaf that agree in all fields but two are instances of a template with those two
variable. A template found in enough documents is dropped from all but the
first. At least four tokens and half of what a template fixes must be constant:
rows of a table share their form, not their figures, so they are compared
exactly.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar.llm.storage import stored, take_lines_out

_VARIABLE = "<*>"
#: Lines up to this many tokens have one field more, so that a field is a single name.
_SHORT = 10
_LEAST_CONSTANT = 4


def _open_templates(tokens: Column, fields: int, varying: bool = True) -> Column:
    """The keys of the templates that leave two of the fields behind the first token open.

    Without ``varying`` tokens every template of a long line has enough constant ones.
    """
    count = F.size(tokens)
    edges = [F.floor((count - 1) * k / fields).cast("int") + 2 for k in range(fields + 1)]
    parts = [F.slice(tokens, 1, 1), *(F.slice(tokens, a, b - a) for a, b in zip(edges, edges[1:]))]
    described = [F.array(*map(F.xxhash64, parts)).alias("hashes")]
    if varying:
        described.append(F.array(*map(F.size, parts)).alias("sizes"))
        described.append(F.array(*(F.size(F.array_remove(part, _VARIABLE)) for part in parts)).alias("constants"))

    def keys(line: Column) -> Column:
        found = []
        for number, left in enumerate(combinations(range(1, fields + 1), fields - 2)):
            kept = (0, *left)
            key = F.xxhash64(count, F.lit(number), *(line["hashes"][k] for k in kept))
            if varying:
                constant, fixed = (sum(line[name][k] for k in kept) for name in ("constants", "sizes"))
                key = F.when((constant >= _LEAST_CONSTANT) & (constant * 2 >= fixed), key)
            found.append(key)
        return F.array_compact(F.array(*found)) if varying else F.array(*found)

    # Each part is described once, however many templates have it.
    return F.flatten(F.transform(F.array(F.struct(*described)), keys))


def template_keys(line: Column, fields: int) -> Column:
    """One key for each template that ``line`` is an instance of; a blank line has none.

    A line with too few constant tokens for an open field is its own template,
    in which only tokens with digits vary. If most tokens have digits, the key is
    that of the exact tokens.
    """
    plain = F.regexp_replace(line, r"[^\s]*[0-9][^\s]*", _VARIABLE)

    def split(text: Column) -> Column:
        return F.filter(F.split(text, r"\s+"), lambda t: t != "")

    def keys(t: Column) -> Column:
        count = F.size(t)
        itself = F.array(F.xxhash64(count, t))
        found = F.when(count <= _SHORT, _open_templates(t, fields + 1)).otherwise(_open_templates(t, fields))
        return (
            F.when(count == 0, F.array().cast("array<bigint>"))
            .when((count > _SHORT) & ~F.array_contains(t, _VARIABLE), _open_templates(t, fields, varying=False))
            .when(F.size(F.array_remove(t, _VARIABLE)) * 2 < count, F.array(F.xxhash64(count, split(line))))
            .when(count <= _LEAST_CONSTANT, itself)
            .otherwise(F.flatten(F.transform(F.array(found), lambda k: F.when(F.size(k) == 0, itself).otherwise(k))))
        )

    # The tokens are bound once, so that each line is split once.
    tokens = split(F.when(line.rlike("[0-9]"), plain).otherwise(line))
    return F.flatten(F.transform(F.array(tokens), keys))


def drop_recurring_lines(docs: DataFrame, least_documents: int = 3, fields: int = 4) -> DataFrame:
    """``docs`` with the lines of recurring templates taken out of ``text``, and ``n_lines`` and ``n_dropped``.

    A template recurs when at least ``least_documents`` documents have it. It
    stays in the document with the smallest ``doc_id``. The other lines keep
    their order and spelling. A text whose lines are all dropped becomes empty,
    a null text stays null with 0 lines, blank lines are never dropped.
    Repeated rows count as one document and get the same lines. Columns named
    as the added ones are replaced; no rows give no rows.
    """
    docs = docs.drop("n_lines", "n_dropped")
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("number", "line"))
    keyed = lines.select("doc_id", "number", F.explode(template_keys(F.col("line"), fields)).alias("template"))
    keyed = stored(keyed, "line-templates")
    recurring = (
        keyed.groupBy("template", "doc_id")
        .agg(F.lit(1).alias("one"))
        .groupBy("template")
        .agg(F.count("*").alias("documents"), F.min("doc_id").alias("first"))
        .where(F.col("documents") >= least_documents)
    )
    dropped = (
        keyed.join(recurring, "template")
        .where("doc_id > first")
        .groupBy("doc_id")
        .agg(F.collect_set("number").alias("_dropped"))
    )
    marked = (
        docs.join(dropped, "doc_id", "left")
        .withColumn("n_lines", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)))
        .withColumn("n_dropped", F.coalesce(F.size("_dropped"), F.lit(0)))
    )
    return take_lines_out(marked, "_dropped").select(*docs.columns, "n_lines", "n_dropped")
