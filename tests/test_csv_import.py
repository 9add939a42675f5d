"""Import of raw CSV logs: values come through unchanged, faults stop it before anything is written."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from transferwatch.operators.validation import ValidationError
from transferwatch.sources.csv_import import import_csv_logs
from transferwatch.sources.tables import SourceError

PAYMENTS = "UserID,EventTime,MerchantID,Amount,Country,TransactionSuccessful\n1,2023-01-01 02:00:00,5,1.5,NA,1\n"
HEADER = ",Currency,EventTime,UserID,RecipientID,Amount,IsFraud\n"


def run_import(spark, folder, transfers, payments=PAYMENTS):
    for name, text in (("transfers.csv", transfers), ("payments.csv", payments)):
        (folder / name).write_bytes(text.encode())
    return import_csv_logs(spark, f"{folder}/transfers.csv", f"{folder}/payments.csv", f"{folder}/tables")


def test_values_come_through_unchanged(spark, tmp_path):
    texts = [" USD", "", "NA", 'a "b", c\r\nd\n', "NaN"]
    lines = "".join('{},"{}",2023-03-12 02:10:00.00000{},1,2,1.0E7,0\n'.format(i, t.replace('"', '""'), i) for i, t in enumerate(texts))
    rows = run_import(spark, tmp_path, HEADER + lines).orderBy("row_idx").collect()
    assert [r.Currency for r in rows if r.log == "p2p_log"] == texts
    assert [r.EventTime for r in rows if r.log == "p2p_log"] == [dt.datetime(2023, 3, 12, 2, 10, 0, i) for i in range(5)]
    payment = next(r for r in rows if r.log == "trans_log")
    assert (payment.row_idx, payment.Country, payment.MerchantID, payment.Amount, payment.IsFraud) == (None, "NA", 5, 1.5, None)


@pytest.mark.parametrize("line", [
    "1,,2023-01-01 00:00:00,1,2,3,0\n", "1,USD,31.01.2023 10:00,1,2,3,0\n", "1,USD,2023-01-01 00:00:00,1,2,NaN,0\n",
    "1,USD,2023-01-01 00:00:00,1,x,3,0\n", "1,USD,2023-01-01 00:00:00,1,2,3\n",
])
def test_a_faulty_cell_stops_the_import(spark, tmp_path, line):
    with pytest.raises(ValidationError):
        run_import(spark, tmp_path, HEADER + "0,USD,2023-01-01 00:00:00,1,2,3,0\n" + line)
    assert not os.path.exists(tmp_path / "tables")


def test_a_missing_column_or_an_empty_file_stops_the_import(spark, tmp_path):
    good = HEADER + "0,USD,2023-01-01 00:00:00,1,2,3,0\n"
    for transfers, payments in ((HEADER, PAYMENTS), (good, PAYMENTS.split("\n")[0] + "\n"), (good.replace("IsFraud", "Fraud"), PAYMENTS)):
        with pytest.raises(SourceError):
            run_import(spark, tmp_path, transfers, payments)
    assert not os.path.exists(tmp_path / "tables")
