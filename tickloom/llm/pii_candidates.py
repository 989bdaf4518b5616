"""Candidate PII span detection and weak-supervision labeling functions.

Four strict rules produce spans marked as certain. Looser patterns produce proposals, which labeling
functions evaluate using format checks, gazetteers and context. Each function votes for, votes
against or abstains. All patterns run in linear time in the text length.
"""

import ipaddress
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

CERTAIN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*CERTAIN_KINDS, "ssn", "iban", "secret", "name")
FOR, ABSTAIN, AGAINST = 1, 0, -1

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = r" ?[\[(](?:at|AT)[\])] ?"
_DOT = r"(?:\.| ?[\[(](?:dot|DOT)[\])] ?)"
_SPELLED_EMAIL = re.compile(rf"(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]+)++")
_NAME_WORD = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+"
_NAME = re.compile(rf"(?=\b({_NAME_WORD} {_NAME_WORD})\b)")
_NUMERIC_PATTERNS = {
    "ip": r"(?<!:)(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{4}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?",
    "secret": r"(?<!-)(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]{20,}+",
}
_PROPOSAL_REGEXES = {
    kind: re.compile(rf"(?<!\w)(?:{pattern})(?!\w)", re.ASCII)
    for kind, pattern in _NUMERIC_PATTERNS.items()
}

# Gazetteers: common given names, and known prefixes or suffixes for the other PII types.
_GIVEN_NAMES = frozenset(
    """Ahmed Alice Ana Andreas Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David Elena
    Elizabeth Emily Emma Fatima Francisco François Hans Isabel Jacques James Jane Javier Jean
    Jennifer Jessica John Jorge José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucía Luis
    Manuel Maria María Marie Mary Michael Michel Mohammed Monika Nathalie Nicolas Olga Patricia Paul
    Pedro Peter Philippe Pierre Priya Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula
    Wei William Wolfgang Yuki""".split()
)
_NOT_SURNAMES = frozenset(
    """Airport Avenue Bank Center Church College Company Foundation Hospital Hotel Institute Island
    License Museum Park Road School Square Station Street University""".split()
)
_KNOWN_VALUE_PATTERNS = {
    "email": r".*\b(?:com|org|net|edu|gov|de|fr|es|uk|io)$",
    "ip": r"2[0-9a-f]{3}:",
    "card": r"4|5[1-5]|2[2-7]|3[47]|35|6011|62|65",
    "phone": r"\+(?:1|33|34|39|44|49|52|55|61|81|86|91)",
    "iban": r"AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT|SE",
    "secret": r"AKIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abp]-|[sr]k[-_]",
}
_LAYOUT_PATTERNS = {
    "email": rf"[\w.%+-]{{2,64}}{_AT}.+[A-Za-z]{{2}}",
    "card": r"\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5}",
    "phone": r"\+.+|\(\d{3}\) ?\d{3}-\d{4}|\d{3}([.-])\d{3}\1\d{4}",
    "ssn": r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
    "secret": r"(?=.*[a-z])(?=.*[A-Z]).{20,200}",
}

# Context cues: keywords that indicate a PII type, and keywords that indicate a non-PII value.
_CONTEXT_CHARACTERS = 32
_CUES = {
    "email": "mail|email|contact|write|correo|courriel",
    "ip": "ip|ipv6|address|host|client",
    "card": "card|visa|mastercard|amex|kreditkarte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    "ssn": "ssn|social security",
    "iban": "iban|account|konto|compte|cuenta",
    "secret": "token|key|secret|password|passwd|bearer|passwort|contraseña",
    "name": r"(?:mr|mrs|ms|dr|prof|herr|frau|mme|sr|sra|dear|name is|name|signed)[.:]? $",
}
_COUNTER_CUE = re.compile(
    r"\b(?:order|invoice|isbn|sku|serial|tracking|version|commit|checksum|sha\d*|md5|timestamp)\b"
)


class Span(NamedTuple):
    """A range of code points with an exclusive end. Spans sort by start, then kind."""

    start: int
    kind: int
    end: int
    certain: bool


class Evidence(NamedTuple):
    """Labeling function input: the PII type, span text and lowercased preceding context."""

    kind: str
    value: str
    before: str

    @classmethod
    def of(cls, text: str, span: Span) -> "Evidence":
        context = text[max(0, span.start - _CONTEXT_CHARACTERS) : span.start]
        return cls(KINDS[span.kind], text[span.start : span.end], context.lower())


def find_candidates(texts: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield the index, text and sorted spans of each text that contains candidates.

    Spans never cross line boundaries. Arrow prefilters the lines for each family of patterns, so
    only the few lines that could match are searched in Python.
    """
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    text_indices = pc.list_parent_indices(line_lists).to_numpy()
    lengths = pc.utf8_length(lines).to_numpy() + 1
    line_starts = lengths.cumsum() - lengths
    line_starts -= line_starts[line_lists.offsets.to_numpy()[text_indices]]

    spans_by_text: dict[int, list[Span]] = {}
    for prefilter, finder in _CANDIDATE_FINDERS:
        for line_idx in pc.indices_nonzero(
            pc.match_substring_regex(lines, prefilter)
        ).to_pylist():
            offset = int(line_starts[line_idx])
            for kind, (start, end), certain in finder(lines[line_idx].as_py()):
                span = Span(start + offset, KINDS.index(kind), end + offset, certain)
                spans_by_text.setdefault(int(text_indices[line_idx]), []).append(span)
    for text_idx, spans in spans_by_text.items():
        yield text_idx, texts[text_idx].as_py(), drop_covered_spans(
            spans, by_proposals=False
        )


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def _find_emails(line: str) -> Iterator[tuple]:
    """Find emails by matching the domain first; trying every word as a local part is quadratic."""
    prev_end = 0
    for domain in _MAIL_DOMAIN.finditer(line):
        min_start = max(prev_end, line.rfind("@", prev_end, domain.start()))
        start = min_start + len(
            line[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            prev_end = domain.end()
            yield "email", (start, prev_end), True


def _find_numbers(line: str) -> Iterator[tuple]:
    for match in _IP.finditer(line):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield "ip", match.span(), True
    for match in _CARD.finditer(line):
        if 12 <= len(digits := _extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield "card", match.span(), True
    for match in _PHONE.finditer(line):
        if 9 <= len(_extract_digits(match[0])) <= 15:
            yield "phone", match.span(), True
    for kind, pattern in _PROPOSAL_REGEXES.items():
        yield from ((kind, match.span(), False) for match in pattern.finditer(line))


def _find_spelled_emails(line: str) -> Iterator[tuple]:
    return (("email", match.span(), False) for match in _SPELLED_EMAIL.finditer(line))


def _find_names(line: str) -> Iterator[tuple]:
    return (("name", match.span(1), False) for match in _NAME.finditer(line))


_CANDIDATE_FINDERS = (
    ("@", _find_emails),
    ("[0-9]", _find_numbers),
    (r"[\[(](?:at|AT)[\])]", _find_spelled_emails),
    (f"{_NAME_WORD} {_NAME_WORD}", _find_names),
)


def drop_covered_spans(spans: list[Span], *, by_proposals: bool) -> list[Span]:
    """Drop proposals contained in a `certain` span or, if `by_proposals`, in any longer span.

    Set `by_proposals` only for accepted proposals, or a rejected one would suppress nested spans.
    """
    retained, covered_end = [], 0
    for span in sorted(
        spans, key=lambda span: (span.start, -span.end, not span.certain)
    ):
        if span.certain or span.end > covered_end:
            retained.append(span)
        if span.certain or by_proposals:
            covered_end = max(covered_end, span.end)
    return sorted(retained)


def _vote_on_layout(seen: Evidence) -> int:
    if seen.kind == "ip":
        try:
            return FOR if ipaddress.ip_address(seen.value) else ABSTAIN
        except ValueError:
            return AGAINST
    pattern = _LAYOUT_PATTERNS.get(seen.kind)
    return FOR if pattern and re.fullmatch(pattern, seen.value) else ABSTAIN


def _vote_on_checksum(seen: Evidence) -> int:
    if seen.kind == "card":
        return FOR if passes_luhn(_extract_digits(seen.value)) else AGAINST
    if seen.kind == "iban":
        rotated = (seen.value[4:] + seen.value[:4]).replace(" ", "")
        return (
            FOR
            if int("".join(str(int(char, 36)) for char in rotated)) % 97 == 1
            else AGAINST
        )
    return ABSTAIN


def _vote_on_filler(seen: Evidence) -> int:
    return AGAINST if sum(map(str.isalnum, set(seen.value.lower()))) <= 2 else ABSTAIN


def _vote_on_gazetteer(seen: Evidence) -> int:
    if seen.kind == "name":
        first, last = seen.value.split(" ")
        return (
            AGAINST
            if last in _NOT_SURNAMES
            else FOR if first in _GIVEN_NAMES else ABSTAIN
        )
    pattern = _KNOWN_VALUE_PATTERNS.get(seen.kind)
    return FOR if pattern and re.match(pattern, seen.value) else ABSTAIN


def _vote_on_cue(seen: Evidence) -> int:
    return (
        FOR
        if re.search(f"(?<![a-z])(?:{_CUES[seen.kind]})(?![a-z])", seen.before)
        else ABSTAIN
    )


def _vote_on_counter_cue(seen: Evidence) -> int:
    return (
        AGAINST if seen.kind != "name" and _COUNTER_CUE.search(seen.before) else ABSTAIN
    )


LABELERS = {
    "layout": _vote_on_layout,
    "checksum": _vote_on_checksum,
    "filler": _vote_on_filler,
    "gazetteer": _vote_on_gazetteer,
    "cue": _vote_on_cue,
    "counter_cue": _vote_on_counter_cue,
}
