"""Importing report files of different layouts. The files are made up for these tests."""

import datetime as dt

import pytest

from seawake.sources.report_csv import column_places, read_report_files

USUAL = 'id,MMSI,BaseDateTime,LAT,LON,SOG,VesselName,VesselType,Status\n'


def test_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(USUAL + '1,1234567,2024-03-01 00:00:05,29.5,-90.25,12.5,"Åse, ""the\nsecond""", 70 ,NA\n'
                                            '1,1234567,2024-03-01 00:00:05,29.5,-90.25,12.5,"Åse, ""the\nsecond""", 70 ,NA\n')
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep" / "b.csv").write_text("SOG,Longitude,latitude,Base Date Time,mmsi,Remark,SOG,id,draft\n"
                                             "3.5,-91,28,2024-03-01T01:00:00,999999999999,x,0,2,many\n")
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "only_header.csv").write_text("MMSI,BaseDateTime,Lat,Lon\n")
    first, again, other = sorted(read_report_files(spark, str(tmp_path)).collect(), key=lambda r: r.id)
    assert first == again
    assert (first.mmsi, first.ts, first.lat, first.sog) == ("001234567", dt.datetime(2024, 3, 1, 0, 0, 5), 29.5, 12.5)
    assert (first.vessel_name, first.vessel_type, first.status, first.draft) == ('Åse, "the\nsecond"', 70, None, None)
    assert (other.mmsi, other.ts, other.lat, other.lon, other.sog, other.draft) == (
        "999999999999", dt.datetime(2024, 3, 1, 1), 28.0, -91.0, 3.5, None)


def test_a_file_without_a_needed_column_is_refused_by_name(spark, tmp_path):
    (tmp_path / "good.csv").write_text(USUAL)
    (tmp_path / "bad.csv").write_text("id,LAT,BaseDateTime\n1,2,2024-03-01 00:00:00\n")
    with pytest.raises(ValueError, match=r"bad\.csv has no column for MMSI, longitude$"):
        read_report_files(spark, str(tmp_path))


def test_a_folder_without_files_holds_no_reports(spark, tmp_path):
    assert read_report_files(spark, str(tmp_path)).count() == 0


def test_the_first_of_two_equal_names_counts():
    assert column_places(["Sog", None, "LAT", "Latitude", "SOG", "Wind"]) == {"sog": 0, "lat": 2}
