import pytest

from tidyload.sources.extract import UnknownExtractorError, extract


def test_records_source_reads_its_rows(spark, sf_dir):
    df = extract(spark, sf_dir, "shop_api")
    assert df.select("source_name").distinct().collect() == [("shop_api",)]


def test_file_source_parses_its_files(spark, sf_dir):
    df = extract(spark, sf_dir, "partner_csv")
    assert {"path", "line_no", "order_id", "shape_error"} <= set(df.columns)
    assert df.select("source_name").distinct().collect() == [("partner_csv",)]


def test_unknown_source_lists_known_names_sorted(spark, sf_dir):
    with pytest.raises(UnknownExtractorError) as err:
        extract(spark, sf_dir, "partner_xml")
    assert str(err.value) == (
        "No extractor registered as 'partner_xml'. Available: legacy_ftp, marketplace, partner_csv, "
        "partner_jsonl, shop_api, shop_lines."
    )
