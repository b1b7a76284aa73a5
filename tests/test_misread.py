"""Text read in the wrong encoding is restored, and good text is left alone."""

from pyspark.sql import functions as F

from tidyload.functions.misread import Judge, count_pairs, readings, repaired

# Made-up notes in which every second one has letters outside ASCII.
GOOD = ["Straße frei", "plain", "café fermé", "Größe über 5 €", "mañana", "no ½ measures", "ça va, garçon", "Привет", "日本", "żółć"]


def as_windows(text):
    """The text as it looks when its UTF-8 bytes are read as windows-1252."""
    return "".join(bytes([b]).decode("cp1252", "ignore") or chr(b) for b in text.encode())


def test_both_accidents_are_undone(spark):
    counts = count_pairs(spark.createDataFrame([(t,) for t in [*GOOD * 5, None, ""]], "note string"), "note")
    assert counts["aß"] == 5 and "la" not in counts and not any("П" in pair for pair in counts)
    damaged = [(t, as_windows(t)) for t in GOOD] + [(t, t.encode("cp1252").decode("cp850")) for t in GOOD[:7]]
    rows = [*damaged, *((t, t) for t in GOOD), (None, None), ("", ""), ("é" * 50_000, as_windows("é" * 50_000))]
    found = spark.createDataFrame(rows, "good string, read string").select("good", repaired(F.col("read"), counts).alias("text"))
    assert [r.text for r in found.collect()] == [r.good for r in found.collect()]


def test_text_without_evidence_stays():
    assert Judge({}).repaired("Ú") == "Ú" and Judge({}).repaired(None) is None
    assert readings("日") == ["日"] and "é" in readings("Ã©") and "é" in readings("Ú")
