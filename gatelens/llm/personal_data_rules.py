"""Patterns for candidate PII spans, and the weak labelers that vote on each candidate.

Patterns use Java regex syntax. They are possessive and match only from the start of a character run, so matching
takes linear time and does not grow the stack, regardless of text length.
"""

from dataclasses import dataclass

from gatelens.llm.spans import bind, find_matches, quoted

LABELERS = ("check", "layout", "gazetteer", "cue", "boundary")
TRAITS = ("after_colon", "on_own_line", "repetitive")

# Gazetteers: common top-level domains, card issuer prefixes, calling codes, IBAN countries, given names and
# street suffixes.
TOP_LEVEL_DOMAINS = "com org net edu gov info io co eu us uk ca au de at ch fr be es mx it nl se pl br in jp cn ru"
ISSUER_PREFIXES = "22 23 24 25 26 27 34 35 37 4 51 52 53 54 55 6011 62 64 65"
CALLING_CODES = "1 7 20 27 30 31 32 33 34 36 39 41 43 44 45 46 47 48 49 52 54 55 61 64 65 81 82 86 90 91 351 353"
BANK_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE"
GIVEN_NAMES = """
    Ahmed Alice Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David Elizabeth Emily Emma Fatima François
    Hans Isabel James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Klaus Laura Linda Lucía
    Manuel Maria María Marie Mary Michael Michel Mohammed Monika Nathalie Olivia Patricia Paul Peter Philippe Pierre
    Priya Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang"""
STREET_WORDS = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Way"
)

# Context words indicating that the following number or name is not PII.
NON_PII_CUES = (
    "build invoice isbn order release section serial sku ticket total tracking version"
)


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _rlike(pattern: str, text_sql: str = "m.value") -> str:
    return f"{text_sql} RLIKE {quoted(pattern)}"


def _preceded_by_cue(words: str) -> str:
    return _rlike(
        rf"(?iu)(?<!\p{{L}}){_regex_alternation(words)}(?!\p{{L}})[^\n]{{0,14}}\z",
        "m.before",
    )


_DIGITS = "regexp_replace(m.value, '[^0-9]', '')"
_LUHN_TERM = "IF(place % 2 = 1, digit, translate(digit, '0123456789', '0246813579'))"
_PASSES_LUHN = bind(
    f"""IF(length(digits) BETWEEN 16 AND 19, aggregate(
        sequence(1, length(digits)), 0,
        (total, place) -> total + int({bind(_LUHN_TERM, digit="substring(digits, -place, 1)")})) % 10 = 0, false)""",
    digits=_DIGITS,
)
_PASSES_MOD_97 = """aggregate(
    regexp_extract_all(concat(substring(m.value, 5), left(m.value, 4)), '[A-Z0-9]', 0), 0,
    (rest, symbol) -> (rest * IF(symbol < 'A', 10, 100) + int(conv(symbol, 36, 10))) % 97) = 1"""


@dataclass(frozen=True)
class Finder:
    """A rule that finds candidate spans of one ``kind`` by ``pattern`` and defines the labelers for a match ``m``.

    ``check`` (ranges and checksums), ``layout`` (conventional formatting) and ``gazetteer`` are SQL predicates that
    return null to abstain. ``cues`` are context words that precede such data. Matches of a ``base`` finder that pass
    the check are reported regardless of other votes. Texts not matching the cheap prefilter ``needs`` are skipped.
    """

    kind: str
    pattern: str
    needs: str
    cues: str
    check: str = "NULL"
    layout: str = "NULL"
    gazetteer: str = "NULL"
    base: bool = False

    def candidates(self, text_sql: str, finder_index: int) -> str:
        """Build SQL for a text's candidates, with ``votes`` (1, -1 or 0) in LABELERS order and ``traits`` in TRAITS order."""
        cue_vote = f"CASE WHEN {_preceded_by_cue(self.cues)} THEN true WHEN {_preceded_by_cue(NON_PII_CUES)} THEN false END"
        inside_token = (
            _rlike(r"[\p{L}\p{N}_]\z", "m.before")
            + " OR "
            + _rlike(r"^(?:[\p{L}_]|\.?\p{N})", "m.after")
        )
        predicates = (
            self.check,
            self.layout,
            self.gazetteer,
            cue_vote,
            f"IF({inside_token}, false, NULL)",
        )
        traits = (
            _rlike(r": *\z", "m.before"),
            _rlike(r"(?:^|\n)\z", "m.before")
            + " AND "
            + _rlike(r"^(?:\n|\z)", "m.after"),
            _rlike(r"(.)\1{5}"),
        )
        votes = ", ".join(
            f"coalesce(2 * int(boolean({predicate})) - 1, 0)"
            for predicate in predicates
        )
        candidates_sql = f"""transform({find_matches(text_sql, self.pattern)}, m -> named_struct(
            'finder', {finder_index}, 'start', m.start, 'end', m.end,
            'votes', array({votes}), 'traits', array({", ".join(f"int({trait})" for trait in traits)})))"""
        return f"IF({_rlike(self.needs, text_sql)}, {candidates_sql}, array())"


_EMAIL_CUES = "contact correo courriel e-mail email mail write"
_PHONE_CUES = "call cell fax mobile phone tel telefon teléfono téléphone"

FINDERS = (
    Finder(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        cues=_EMAIL_CUES,
        check="true",
        layout=_rlike(r"^[^@]{1,64}@.*\.[A-Za-z]{2,24}$"),
        gazetteer=_rlike(rf"(?i)\.{_regex_alternation(TOP_LEVEL_DOMAINS)}$"),
        base=True,
    ),
    Finder(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        needs="[0-9]",
        cues="address client host ip login server",
        check="forall(split(m.value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))",
        layout=_rlike(r"^[1-9][0-9]{0,2}(?:\.(?:0|[1-9][0-9]{0,2})){3}$"),
        base=True,
    ),
    Finder(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        needs="[0-9]",
        cues="amex card carte credit karte kreditkarte mastercard tarjeta visa",
        check=_PASSES_LUHN,
        layout=_rlike(
            r"^[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})$"
        ),
        gazetteer=_rlike(f"^{_regex_alternation(ISSUER_PREFIXES)}"),
        base=True,
    ),
    Finder(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs=r"\+",
        cues=_PHONE_CUES,
        check=bind("digits BETWEEN 8 AND 15", digits=f"length({_DIGITS})"),
        layout=_rlike(
            r"^\+[0-9]{1,15}+(?:[ .-]?\([0-9]{1,4}\))?(?:[ .-]?[0-9]{1,10}+){0,5}$"
        ),
        gazetteer=_rlike(rf"^\+{_regex_alternation(CALLING_CODES)}"),
        base=True,
    ),
    Finder(
        "email",
        r"(?<![\w.%+-])[\w.%+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++",
        needs=r"[\[(]at",
        cues=_EMAIL_CUES,
        layout="true",
        gazetteer=_rlike(rf"(?i)\W{_regex_alternation(TOP_LEVEL_DOMAINS)}$"),
    ),
    Finder(
        "phone",
        r"(?=[(0-9])(?<![\w+(])(?<![0-9)][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ -]?[0-9])",
        needs="[0-9]",
        cues=_PHONE_CUES,
        layout=_rlike(r"^(?:\([2-9]..\) ?|[2-9]..[.-])...[.-]"),
    ),
    Finder(
        "ssn",
        r"[0-9](?<![0-9+-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        needs="[0-9]",
        cues="security ssn taxpayer",
        check="NOT " + _rlike(r"^(?:000|666|9)|-00-|-0000"),
        layout="true",
    ),
    Finder(
        "iban",
        r"[A-Z](?<!\w[A-Z])[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        needs="[0-9]",
        cues="account bank compte cuenta iban konto",
        check=_PASSES_MOD_97,
        gazetteer=_rlike(f"^{_regex_alternation(BANK_COUNTRIES)}"),
    ),
    Finder(
        "address",
        r"[0-9](?<!\S[0-9])[0-9]{0,4}+(?: \p{Lu}\p{Ll}++){2,4}+",
        needs="[0-9]",
        cues="address adresse deliver dirección live lives ship",
        gazetteer=_rlike(rf"\p{{Ll}} {_regex_alternation(STREET_WORDS)}$"),
    ),
    Finder(
        "name",
        r"\p{Lu}(?<!\p{L}\p{Lu})\p{Ll}++ \p{Lu}\p{Ll}++(?!\p{L}| \p{Lu}\p{Ll})",
        needs=r"\p{Lu}",
        cues="dear dr frau herr madame monsieur mr mrs ms name patient señor señora signed",
        gazetteer=_rlike(f"^{_regex_alternation(GIVEN_NAMES)} "),
    ),
)
