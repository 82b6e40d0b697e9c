"""Personal data replaced by surrogates: same kind, same shape, another person.

Every distinct entity of the corpus gets one surrogate from a keyed hash, so all its
mentions still refer to the same thing. Names get one for each of their parts, so that
a person is still the same with and without first name or title. Surrogates that two entities would share, or
that are themselves found in the corpus, are drawn again, so different entities stay
different and nobody's real data is put in another's place.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gridwind.llm.storage import landed

# Characters of an IBAN after country and check digits.
IBAN_LENGTHS = {
    11: "NO", 12: "BE", 14: "DK|FI|FK|FO|GL|NL|SD", 15: "MK|SI", 16: "AT|BA|EE|KZ|LT|LU|MN|XK",
    17: "CH|HR|LI|LV", 18: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 19: "AE|GI|IL|IQ|OM|SO|TL",
    20: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 21: "LY|PT|ST", 22: "IS|TR",
    23: "BI|DJ|FR|GR|IT|MC|MR|SM", 24: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV", 25: "BR|EG|PS|QA|UA",
    26: "JO|KW|MU|YE", 27: "MT|SC", 28: "LC", 29: "RU"}
_IBANS = "|".join(rf"(?:{c})\d\d(?: ?[A-Z0-9]){{{n}}}" for n, c in IBAN_LENGTHS.items())
# What each kind of entity looks like, in the order in which they are tried.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "secret": r"\bAKIA[0-9A-Z]{16}\b|\b(?:ghp_|sk-)[A-Za-z0-9]{16,}"
              r"|\b(?i:password|passwd|token|secret|api_?key)\s{0,3}[=:]\s{0,3}[\"']?[A-Za-z0-9+/_-]{8,}",
    "ip": r"\b(?:\d{1,3}\.){3}\d{1,3}\b",
    "iban": rf"\b(?=[A-Z]{{2}}\d\d)(?:{_IBANS}|[A-Z]{{2}}\d\d(?: ?\d{{4}}){{3,7}})\b",
    # In one piece or in the groups printed on cards; of these, only numbers with a valid check
    # digit count, so that most order numbers and the like stay.
    "card": r"\b(?=[2-6])(?:\d{14,19}|\d{4}(?:[ -]\d{4}){3}(?:[ -]?\d{1,3})?|\d{4}[ -]\d{6}[ -]\d{4,5})\b",
    "ssn": r"\b\d{3}-\d{2}-\d{4}\b",
    "phone": r"(?:\+1[ .-]?)?(?:\(\d{3}\)|\b\d{3})[ .-]?\d{3}[ .-]\d{4}\b"
             r"|(?<![\w+])\+[1-9](?:[ ./()-]{0,2}\d){7,14}(?!\d)",
    "man": r"\b(?:Mr\.|Herr|Monsieur|Señor|Господин) \p{Lu}\p{L}+(?: \p{Lu}\p{L}+)?",
    "woman": r"\b(?:Mrs\.|Ms\.|Frau|Madame|Señora|Госпожа) \p{Lu}\p{L}+(?: \p{Lu}\p{L}+)?",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
# Kinds whose separators vary between mentions of the same number.
NUMBERS = ("iban", "card", "ssn", "phone")
NAMES = ("man", "woman")
# What may be a part of a name.
WORD = r"(?<!\p{L})\p{Lu}\p{L}+"
# Syllables for names, and the endings that mark them as a man's or a woman's.
SYLLABLES = {"latin": ["ba", "do", "fe", "ga", "li", "mo", "ne", "ra", "si", "ta", "vo", "ze"],
             "cyrillic": ["ба", "до", "фе", "га", "ли", "мо", "не", "ра", "си", "та", "во", "зе"]}
ENDINGS = {("man", "latin"): "n", ("woman", "latin"): "a",
           ("man", "cyrillic"): "н", ("woman", "cyrillic"): "а"}


def _kind(entity: Column) -> Column:
    cases = F
    for kind, pattern in PATTERNS.items():
        cases = cases.when(entity.rlike(f"^(?:{pattern})$"), F.lit(kind))
    return cases


def _identity(kind: Column, entity: Column) -> Column:
    """What all mentions of the same thing have in common."""
    return F.when(kind.isin(*NUMBERS), F.regexp_replace(entity, "[^A-Z0-9]", "")).when(
        kind == "email", F.lower(entity)).otherwise(entity)


def _number(seed: Column, i: Column, below: int) -> Column:
    """The i-th number drawn from a seed of 128 hexadecimal digits."""
    return F.conv(F.substring(seed, (i * 3) % 125 + 1, F.lit(4)), 16, 10).cast("int") % below


def _redrawn(text: Column, seed: Column) -> Column:
    """Every ASCII letter and digit replaced by another of its sort, the rest left alone."""
    def char(c: Column, i: Column) -> Column:
        def pick(alphabet: str) -> Column:
            return F.substring(F.lit(alphabet), _number(seed, i, len(alphabet)) + 1, F.lit(1))
        return F.when(c.between("0", "9"), pick("0123456789")).when(
            c.between("a", "z"), pick("abcdefghijklmnopqrstuvwxyz")).when(
            c.between("A", "Z"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ")).otherwise(c)
    return F.array_join(F.transform(F.split(text, ""), char), "")


def _name(entity: Column, kind: Column, seed: Column, syllables: int) -> Column:
    """A new name in the entity's script and with an ending of its gender."""
    def build(script: str) -> Column:
        parts = [F.get(F.array(*map(F.lit, SYLLABLES[script])), _number(seed, F.lit(j), 12))
                 for j in range(syllables)]
        end = F.when(kind == "man", ENDINGS["man", script]).otherwise(ENDINGS["woman", script])
        return F.initcap(F.concat(*parts, end))
    return F.when(entity.rlike("\\p{IsCyrillic}"), build("cyrillic")).otherwise(build("latin"))


def _surrogate(kind: Column, entity: Column, seed: Column, attempt: int) -> Column:
    """A made-up entity of the same kind and shape; names grow with every attempt, so that
    there are enough of them."""
    def keep_head(pattern: str) -> Column:
        head = F.regexp_extract(entity, pattern, 0)
        return F.concat(head, _redrawn(F.substring(entity, F.length(head) + 1, F.length(entity)), seed))
    tail = F.regexp_extract(entity, r"\.[A-Za-z]+$", 0)
    local = F.substring(entity, F.lit(1), F.length(entity) - F.length(tail))
    # Short addresses may run out, so later attempts put more letters in front.
    more = F.substring(F.translate(seed, "0123456789", "ghijklmnop"), 1, max(0, attempt - 3))
    number = F.substring(F.concat(F.substring(entity, 1, 1), _redrawn(F.substring(entity, F.lit(2), F.length(entity)), seed)),
                         F.lit(1), F.length(entity) - 1)
    checked = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(
        number, d.cast("string"))), lambda n: F.call_function("luhn_check", n))[0]
    return F.when(kind == "email", F.concat(more, _redrawn(local, seed), tail)).when(
        kind == "card", checked).when(
        kind == "ip", F.array_join(F.transform(
            F.split(entity, "\\."), lambda _, i: (_number(seed, i, 254) + 1).cast("string")), ".")).when(
        kind.isin(*NAMES), _name(entity, kind, seed, 4 + attempt)).when(
        kind == "secret", keep_head(r"^(?:AKIA|ghp_|sk-|.*[=:]\s*[\"']?)")).when(
        kind == "iban", keep_head("^..")).otherwise(keep_head("^."))


def _in_shape_of(entity: Column, number: Column) -> Column:
    """A number written with the separators of a mention."""
    def char(c: Column, i: Column) -> Column:
        before = F.length(F.regexp_replace(F.substring(entity, F.lit(1), i), "[^A-Z0-9]", ""))
        return F.when(c.rlike("[A-Z0-9]"), F.substring(number, before + 1, F.lit(1))).otherwise(c)
    return F.array_join(F.transform(F.split(entity, ""), char), "")


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for each distinct (kind, identity); no two are equal, none is an identity."""
    open_, done, attempt = entities, None, 0
    while True:
        seed = F.sha2(F.concat_ws("\x00", F.lit(key), "kind", "identity", F.lit(str(attempt))), 512)
        drawn = open_.withColumn("_seed", seed).select(
            "kind", "identity", _surrogate(F.col("kind"), F.col("identity"), F.col("_seed"), attempt).alias(
                "surrogate"))
        real = entities.select("kind", F.col("identity").alias("surrogate"))
        free = drawn.join(real, ["kind", "surrogate"], "left_anti")
        if done is not None:
            free = free.join(done, ["kind", "surrogate"], "left_anti")
        won = landed(free.groupBy("kind", "surrogate").agg(F.min("identity").alias("identity")),
                     "surrogates")
        done = won if done is None else done.unionByName(won)
        open_ = landed(open_.join(won, ["kind", "identity"], "left_anti"), "open")
        if open_.isEmpty():
            return done
        attempt += 1


def replace_private_data(docs: DataFrame, key: str | None = None) -> DataFrame:
    """The documents with every detected entity in ``text`` replaced by its surrogate.

    Emails, passwords and access keys, IP addresses, IBANs, card, social security and
    phone numbers, and names after a title are found by pattern. Where a document names
    somebody with a title, the parts of that name are also replaced in the rest of it. The same ``key``
    gives the same surrogates for the same corpus; whoever lacks it cannot rebuild
    them from guesses. Unless given, it is drawn at random and forgotten. Texts without
    entities, null texts and all other columns stay as they are.
    """
    key = key or secrets.token_hex(32)
    entity = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    found = docs.select(F.col("doc_id").alias("_doc"), F.explode(F.array_distinct(
        entity)).alias("entity")).withColumn("kind", _kind(F.col("entity"))).where(
        (F.col("kind") != "card") | F.call_function("luhn_check", F.regexp_replace("entity", "[ -]", "")))
    parts = F.when(F.col("kind").isin(*NAMES), F.slice(F.split("entity", " "), 2, 9)).otherwise(
        F.array(_identity(F.col("kind"), F.col("entity"))))
    mentions = landed(found.select("*", F.posexplode(parts).alias("place", "identity")), "mentions")
    surrogates = assign_surrogates(
        landed(mentions.select("kind", "identity").distinct(), "entities"), key)
    shaped = F.when(F.col("kind").isin(*NUMBERS), _in_shape_of(F.col("entity"), F.col("surrogate"))
                    ).otherwise(F.col("surrogate"))
    drawn = landed(mentions.join(surrogates, ["kind", "identity"]).select(
        "_doc", "entity", "kind", "place", "identity", shaped.alias("surrogate")), "drawn")
    is_name = F.col("kind").isin(*NAMES)
    titled = drawn.where(is_name).groupBy("_doc", "entity").agg(F.concat_ws(
        " ", F.substring_index("entity", " ", 1), F.sort_array(F.collect_set(F.struct(
            "place", "surrogate")))["surrogate"]).alias("surrogate"))
    # A part that a man and a woman share is taken for the man's where no title tells.
    untitled = drawn.where(is_name).groupBy("_doc", F.col("identity").alias("entity")).agg(
        F.min_by("surrogate", "kind").alias("surrogate"))
    named = F.lit(True).alias("named")
    own = drawn.where(~is_name).select("_doc", "entity", "surrogate", F.lit(False).alias("named")).distinct(
        ).unionByName(titled.select("*", named)).unionByName(untitled.select("*", named)).groupBy("_doc").agg(
        F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("_new"),
        F.bool_or("named").alias("_named"))

    def replaced(pieces: Column, found: Column) -> Column:
        """The text between the finds and their surrogates, if they have one, in turn."""
        return F.array_join(F.flatten(F.zip_with(pieces, F.transform(
            found, lambda e: F.coalesce(F.col("_new")[e], e)), lambda p, e: F.array(
            p, F.coalesce(e, F.lit(""))))), "")
    pieces = F.split("text", ANY)
    text = F.when(F.col("_new").isNull(), F.col("text")).when(F.col("_named"), replaced(F.transform(
        pieces, lambda p: replaced(F.split(p, WORD), F.regexp_extract_all(p, F.lit(WORD), F.lit(0)))),
        entity)).otherwise(replaced(pieces, entity)).alias("text")
    return docs.join(own, F.col("doc_id").eqNullSafe(F.col("_doc")), "left").select(
        *(text if c == "text" else docs[c] for c in docs.columns))


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with surrogates for personal data."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return replace_private_data(docs)


def hide_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    return replace_private_data(docs)
