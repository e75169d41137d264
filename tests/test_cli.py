import os

from tidemark.__main__ import main


def test_nightly_then_rerun_of_failed_tables(spark, small, scratch, capsys):
    root = os.path.join(scratch, "cli")
    status = main([small, root, "--batch-id", "nightly-1", "--tables", "work_order", "lease"])
    out = capsys.readouterr()
    lines = sorted(line.split("\t") for line in out.out.strip().splitlines())
    assert [line[0] for line in lines] == ["LEASE", "WORK_ORDER"]
    if status == 1:
        assert out.err.startswith("QC: ")
        assert main([small, root, "--batch-id", "rerun-1", "--rerun-failed"]) in (0, 1)
        rerun = capsys.readouterr().out.strip().splitlines()
        assert rerun and all(line.split("\t")[2] == "0" for line in rerun)
    else:
        assert status == 0 and all(line[3] == "HEALTHY" for line in lines)


def test_checks_only_run_adds_no_audit_rows(spark, small, scratch, capsys):
    from tidemark.plans.load import Warehouse

    root = os.path.join(scratch, "cli-checks")
    main([small, root, "--batch-id", "b-1", "--tables", "property"])
    before = Warehouse.at(spark, small, root).audit.read().count()
    capsys.readouterr()
    main([small, root, "--batch-id", "b-2", "--tables", "property", "--checks-only"])
    assert Warehouse.at(spark, small, root).audit.read().count() == before


def test_a_table_that_only_its_configuration_describes(small, spark, scratch, tmp_path, capsys):
    from tidemark.__main__ import main
    from tidemark.plans.upkeep import SALES_ORDER_YAML

    file = tmp_path / "sales.yaml"
    file.write_text(SALES_ORDER_YAML)
    database = f"cli_{scratch[-8:]}"
    assert main([small, scratch, "--specs", str(file), "--database", database]) == 0
    assert capsys.readouterr().out.startswith("SALES_ORDER\tincremental\t")
    assert spark.table(f"{database}.SALES_ORDER").count() == spark.read.parquet(f"{small}/orders.parquet").count()
