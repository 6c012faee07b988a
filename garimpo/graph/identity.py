"""Decide which partner rows stand for the same person.

The registry masks personal ids, so different people can share one; it uses fillers where an id is unknown;
and it spells one name in several ways. The evidence is used from strongest to weakest, and a doubtful row is
left on its own, because one false match can merge two economic groups.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garimpo.functions.registry import corporate_partner_root, is_usable_partner_id
from garimpo.functions.text import null_to_empty, tokenize_name
from garimpo.graph.components import connected_components, build_star_edges
from garimpo.graph.slips import find_typo_corrections
from garimpo.plans.joins import skew_join
from garimpo.plans.key_filter import build_bloom_filter, estimate_filter_words
from garimpo.plans.scratch import materialize, materialize_with_count

# Connecting words of Portuguese names, which spellings add or leave out at will.
NAME_PARTICLES = ("D", "DA", "DAS", "DE", "DO", "DOS", "E")

# The registry's age classes; any other value says nothing about age.
AGE_CLASSES = tuple("123456789")

_PLACEHOLDER_ID_PATTERN = r"\A[^0-9]*(?:([0-9])(?:\1|[^0-9])*+)?\z"
_SPELLING_COLUMNS = ["_mask", "_name", "_age"]


def _composite_key(*parts: Column) -> Column:
    """The parts as one text; null if any of them is."""
    separated = [piece for part in parts for piece in (F.lit("|"), part)]
    return F.concat(*separated[1:])


def _spelling_digest() -> Column:
    return F.sha1(_composite_key(*map(F.col, _SPELLING_COLUMNS)))


def _with_match_fields(partners: DataFrame) -> DataFrame:
    """Add what each row says about its partner; any of it may be null.

    ``_company`` is a corporate partner's root, ``_mask`` an id that is no filler, ``_name`` the name without
    case, accents, punctuation and particles, ``_age`` the age class or empty, and ``_spelling`` their digest.
    """
    partner_id = F.col("cpf_cnpj_socio")
    is_informative = is_usable_partner_id(partner_id) & ~partner_id.rlike(
        _PLACEHOLDER_ID_PATTERN
    )
    words = F.filter(
        tokenize_name(F.col("nome_socio")), lambda word: ~word.isin(*NAME_PARTICLES)
    )
    evidence = {
        "_company": F.when(is_informative, corporate_partner_root()),
        "_mask": F.when(is_informative, partner_id),
        "_age": F.when(
            F.col("faixa_etaria").isin(*AGE_CLASSES), F.col("faixa_etaria")
        ).otherwise(""),
        "_name": F.nullif(F.array_join("_words", " "), F.lit("")),
    }
    described = (
        partners.withColumn("_words", words).withColumns(evidence).drop("_words")
    )
    return materialize(described).withColumn("_spelling", _spelling_digest())


def _hash_with_replaced_word(words: Column, place: Column, word: Column) -> Column:
    """The hash of the name with the word at one place exchanged, or left out if the new one is null."""
    return F.xxhash64(
        F.concat_ws(
            " ",
            F.slice(words, 1, place),
            word,
            F.slice(words, place + 2, F.size(words)),
        )
    )


def _abbreviation_hashes(words: Column) -> Column:
    """Hashes of a name of three or more words with any one, or all the middle ones, cut to an initial or left out."""

    def of_one(word: Column, place: Column) -> Column:
        return F.array(
            _hash_with_replaced_word(words, place, word.substr(1, 1)),
            _hash_with_replaced_word(words, place, F.lit(None)),
        )

    first = words[0]
    last = F.element_at(words, -1)
    middle = F.slice(words, 2, F.size(words) - 2)
    initials = F.transform(middle, lambda word: word.substr(1, 1))
    of_middle = F.array(
        *(
            F.xxhash64(F.concat_ws(" ", first, *between, last))
            for between in ([initials], [])
        )
    )
    shortened = F.array_union(of_middle, F.flatten(F.transform(words, of_one)))
    return F.when(F.size(words) >= 3, shortened).otherwise(F.array())


def _build_blocking_keys(spellings: DataFrame, names: Column, age: Column) -> DataFrame:
    """Each spelling's ``number`` with a ``form`` for each of some hashed names, under its id and at an age."""
    named = spellings.withColumn("variant", F.explode(names))
    form = F.concat(
        _composite_key(F.col("mask"), age).cast("binary"),
        F.unhex(F.lpad(F.hex("variant"), 16, "0")),
    )
    return named.select(
        "number", form.alias("form"), F.xxhash64("mask", age, "variant").alias("hashed")
    )


def _find_matching_forms(spellings: DataFrame, spelling_count: int) -> DataFrame:
    """Each ``form`` that is a shortening of one ``person`` (``is_fuller``) and how some spelling is written."""
    # Leaving the age out shortens a description just as leaving a word out does.
    age = F.col("_age")
    no_age = F.lit("")
    short = F.col("short")
    in_full = F.array_compact(F.array("name", "intended"))
    as_written = _build_blocking_keys(spellings, in_full, age)
    shortenings = F.array_remove(_abbreviation_hashes(F.col("words")), F.col("name"))
    # Coming from a generator, they are worked out once.
    with_words = spellings.withColumn("words", F.split("text", " "))
    spellings = with_words.withColumn("short", F.explode(F.array(shortenings)))
    without_age = _build_blocking_keys(
        spellings.filter(age != no_age), F.concat(in_full, short), no_age
    )
    may_be_written = build_bloom_filter(
        as_written, "hashed", estimate_filter_words(2 * spelling_count)
    )(F.col("hashed"))
    shortened = (
        _build_blocking_keys(spellings, short, age)
        .union(without_age)
        .filter(may_be_written)
    )

    sides = shortened.withColumn("is_fuller", F.lit(True)).union(
        as_written.withColumn("is_fuller", F.lit(False))
    )
    forms = materialize(
        sides.select("form", F.col("number").alias("person"), "is_fuller")
    )
    met = (
        forms.groupBy("form")
        .agg((F.min("is_fuller") != F.max("is_fuller")).alias("is_met"))
        .filter("is_met")
    )
    numbered = materialize(
        met.select("form", F.monotonically_increasing_id().alias("number"))
    )
    return materialize(
        skew_join(forms, numbered, "form").selectExpr(
            "number AS form", "person", "is_fuller"
        )
    )


def _merge_linked_persons(forms: DataFrame, links: DataFrame) -> DataFrame:
    """The forms with one ``person`` in place of all that some links connect."""
    known = skew_join(
        forms, connected_components(links).toDF("person", "merged"), "person", "left"
    )
    return materialize(
        known.select(
            "form", F.coalesce("merged", "person").alias("person"), "is_fuller"
        )
    )


def _find_canonical_spellings(evidence: DataFrame) -> DataFrame:
    """Map each spelling that has variants under its id to the first of them, ``_preferred``, if that is another.

    Spellings meet through equal forms and are never compared in pairs, so an id may have any number of names.
    A shortened name joins a fuller one only if no second person fits it, so it cannot bridge two strangers.
    Until the end, a spelling goes by a number, which takes far less room than its digest.
    """
    persons = evidence.filter("_company IS NULL").dropna(subset=_SPELLING_COLUMNS)
    spellings = persons.groupBy(
        F.col("_mask").alias("mask"), F.col("_name").alias("text"), "_age"
    ).count()
    contested = spellings.groupBy("mask").agg(
        F.sum("count").alias("rows"), F.max("count").alias("commonest")
    )
    spellings = skew_join(
        spellings, contested.filter("rows > commonest"), "mask", "left_semi"
    )
    labels = {"name": F.xxhash64("text"), "number": F.monotonically_increasing_id()}
    spellings, spelling_count = materialize_with_count(spellings.withColumns(labels))
    slips = find_typo_corrections(
        spellings.groupBy("mask", "text").agg(F.sum("count").alias("support"))
    )
    spellings = materialize(
        spellings.drop("count").join(slips, ["mask", "name"], "left")
    )

    corrected = _build_blocking_keys(
        spellings, F.array(F.coalesce("intended", "name")), F.col("_age")
    )
    links = joining = materialize(build_star_edges(corrected, "number", "form"))
    forms = _find_matching_forms(spellings, spelling_count)
    # Two fuller names that turn out to be one person leave a name that fitted both unambiguous.
    while True:
        forms = _merge_linked_persons(forms, joining)
        fuller = (
            forms.filter("is_fuller")
            .groupBy("form")
            .agg(F.min("person"), F.max("person"))
        )
        written = forms.filter("NOT is_fuller").selectExpr("form", "person AS src")
        fits = written.join(fuller.toDF("form", "first", "last"), "form")
        sole = fits.groupBy("src").agg(
            F.min("first").alias("dst"), F.max("last").alias("last")
        )
        joining, joined = materialize_with_count(
            sole.filter("dst = last AND dst != src").drop("last")
        )
        if not joined:
            break
        links = links.union(joining)
    people = connected_components(links).toDF("number", "person")
    spelled = spellings.selectExpr("number", "mask AS _mask", "text AS _name", "_age")
    members = materialize(spelled.join(people, "number").drop("number"))
    preferred = members.groupBy("person").agg(
        F.min(_spelling_digest()).alias("_preferred")
    )
    return (
        members.join(preferred, "person")
        .filter(_spelling_digest() != F.col("_preferred"))
        .select(*_SPELLING_COLUMNS, "_preferred")
    )


def _with_canonical_spelling(known: DataFrame) -> DataFrame:
    """Add the ``_preferred`` spelling of the rows that have one. Most have none, and are not shuffled."""
    preferred, count = materialize_with_count(_find_canonical_spellings(known))
    hashed = F.xxhash64(*_SPELLING_COLUMNS)
    rows = known.drop("_spelling")
    may_have_one = build_bloom_filter(
        preferred.select(hashed.alias("hashed")), "hashed", estimate_filter_words(count)
    )(hashed)
    joined = skew_join(rows.filter(may_have_one), preferred, _SPELLING_COLUMNS, "left")
    return joined.unionByName(
        rows.filter(~may_have_one), allowMissingColumns=True
    ).withColumn("_spelling", _spelling_digest())


def _partial_match_keys() -> list[Column]:
    """The two partial descriptions of a person: name with age class, and id with age class."""
    age = null_to_empty("faixa_etaria")
    return [
        _composite_key(F.lit("name"), F.col("_name"), age),
        _composite_key(F.lit("id"), F.col("_mask"), age),
    ]


def _match_by_partial_keys(doubtful: DataFrame, known: DataFrame) -> DataFrame:
    """Give a ``_person`` and a ``match_basis`` to rows that lack an id or a name."""
    doubtful = doubtful.withColumn("_clue", F.coalesce(*_partial_match_keys()))
    may_be_sought = build_bloom_filter(
        doubtful, "_clue", estimate_filter_words(doubtful.count())
    )
    suspects = (
        known.select(
            "_person", F.explode(F.array(*_partial_match_keys())).alias("_clue")
        )
        .filter(may_be_sought(F.col("_clue")))
        .groupBy("_clue")
        .agg(
            F.min("_person").alias("_suspect"),
            (F.min("_person") != F.max("_person")).alias("_ambiguous"),
        )
    )
    matched = skew_join(doubtful, suspects, "_clue", "left")

    is_unresolved = F.isnull("_clue") | F.col("_ambiguous")
    on_its_own = F.to_json(
        F.struct("cnpj_basico", "cpf_cnpj_socio", "_name", "faixa_etaria")
    )
    person = F.when(is_unresolved, on_its_own).otherwise(
        F.coalesce("_suspect", "_clue")
    )
    basis = (
        F.when(is_unresolved, "unresolved")
        .when(F.isnull("_name"), "id_and_age")
        .otherwise("name_and_age")
    )
    return matched.withColumns({"_person": person, "match_basis": basis})


def with_person_ids(partners: DataFrame) -> DataFrame:
    """Add an opaque ``person_id`` to every partner row, and the ``match_basis`` it rests on.

    * ``company_id``: a corporate partner, known by its root whatever its name or branch.
    * ``id_and_name``: the same masked id, a compatible age class, and the same name, perhaps mistyped or shortened.
    * ``name_and_age``, ``id_and_age``: the id or the name is missing, and no two known people fit the rest.
    * ``unresolved``: too little to go on; such a row matches nothing outside its own company.
    """
    evidence = _with_match_fields(partners)
    is_known = F.isnotnull("_company") | F.isnotnull("_mask") & F.isnotnull("_name")
    known = _with_canonical_spelling(evidence.filter(is_known)).withColumns(
        {
            "_person": F.coalesce("_company", "_preferred", "_spelling"),
            "match_basis": F.when(F.isnull("_company"), "id_and_name").otherwise(
                "company_id"
            ),
        }
    )
    resolved = known.unionByName(
        _match_by_partial_keys(evidence.filter(~is_known), known),
        allowMissingColumns=True,
    )
    return resolved.select(
        *partners.columns, F.sha1("_person").alias("person_id"), "match_basis"
    )
