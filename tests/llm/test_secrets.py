"""Secret findings on made-up credentials; none of them is real."""

from __future__ import annotations

import pytest

from shelfsort.llm.secrets import find_secrets, guesses_log10, mask_secrets, redact_secrets, secrets_column


def places(text: str) -> list[tuple[str, str]]:
    return [(kind, text[start:end]) for kind, start, end, _ in find_secrets(text)]


def test_fixed_patterns():
    key, digits = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    assert places(f"é {key} and {digits}, {key[:19]}") == [("access", key), ("hex", digits)]
    assert places('Api_Key" : "abc-12" x') == [("assign", 'Api_Key" : "abc-12')]
    assert places("password=abc") == []
    assert places(f"token={digits}") == [("assign", f"token={digits}"), ("hex", digits)]


def test_too_short_value_uses_up_its_text():
    assert places("secret: token : abcdefgh") == []


def test_values_that_are_hard_to_guess():
    assert places("pwd: t7#Kq!9zLw") == [("guess", "t7#Kq!9zLw")]
    assert places("pwd: changeme") == places("pwd: password123") == []


def test_any_number_of_blanks_around_the_separator():
    assert mask_secrets("password        = t7#Kq!9zLw") == "password        = [secret]"
    assert places("pwd" + " " * 300_000 + ":" + "\t" * 300_000 + "t7#Kq!9zLw") == [("guess", "t7#Kq!9zLw")]
    assert places(("pwd" + " " * 300_000) * 2) == []


@pytest.mark.parametrize("easy, hard", [("password", "pwssaodr"), ("20240131", "97315084"), ("aaaaaaaaaa", "akqzmwpxva"), ("qwertyuiop", "qeoruwiptx"), ("abcabcabc", "abdacbcba")])
def test_patterns_cost_less_than_the_same_characters_mixed(easy, hard):
    assert guesses_log10(easy) < guesses_log10(hard)


def test_segmentation_is_the_cheapest_sum():
    assert guesses_log10("dragonmonkey") == pytest.approx(guesses_log10("dragon") + guesses_log10("monkey"))


def test_values_are_guessed_unless_fixed_patterns_cover_them_whole():
    digits = "0123456789abcdef" * 2
    text = f"pwd: t7#Kq!9zLw token=Zx81kQ+w pwd: {digits} pwd: u8#Kq!9zLw pwd: v9#{digits}"
    kinds = [kind for kind, *_ in find_secrets(text)]
    assert kinds == ["guess", "assign", "hex", "guess", "guess", "hex"]
    assert places("password=hunter2x$K9!vQz") == [("assign", "password=hunter2x"), ("guess", "hunter2x$K9!vQz")]


def test_masking():
    assert mask_secrets("a password=abcdef1 b") == "a [secret] b"
    assert mask_secrets("a password=hunter2x$K9!vQz b") == "a [secret] b"
    assert mask_secrets("nothing here") == "nothing here"


def test_odd_rows(odd_docs, no_docs):
    assert odd_docs.select(secrets_column("text").alias("f")).where("size(f) > 0").count() == 0
    assert sorted(redact_secrets(odd_docs).collect(), key=str) == sorted(odd_docs.collect(), key=str)
    assert redact_secrets(no_docs).count() == 0


def test_long_repeat_is_cheap_to_guess_and_quick_to_judge():
    assert guesses_log10("a" * 200_000) < 8 < guesses_log10("ab9" * 3 + "t7#Kq!9z")


def test_sentences_about_credentials_stay_whole():
    for text in ("Your password is incorrect, please try again.", "The secret is patience.", "The token is necessary!", "The passcode is user-friendly."):
        assert mask_secrets(text) == text
    assert mask_secrets("The password is t7#Kq!9zLw.") == "The password is [secret]"


def test_prose_of_the_corpus_is_not_masked(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    clean = docs.where("not text rlike '(?i)(passw|pwd|secret|token|key|credential)[^ ]* *[:=]'")
    guessed = clean.select(secrets_column("text").alias("f")).where("exists(f, x -> x.kind = 'guess')")
    assert clean.count() > 800 and guessed.count() == 0
