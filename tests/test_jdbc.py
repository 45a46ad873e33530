import pytest

from webloom.sources.jdbc import jdbc_options


def test_table_and_query_options():
    assert jdbc_options("jdbc:x", "clients")["dbtable"] == "clients"
    opts = jdbc_options("jdbc:x", "SELECT a FROM t WHERE b > 1", partition_column="a", lower_bound=0,
                        upper_bound=100, num_partitions=4, fetchsize=1000)
    assert opts["dbtable"] == "(SELECT a FROM t WHERE b > 1) q"
    assert opts["numPartitions"] == "4" and opts["fetchsize"] == "1000"


def test_partition_column_needs_bounds():
    with pytest.raises(ValueError):
        jdbc_options("jdbc:x", "t", partition_column="a")


def test_table_names_may_begin_like_a_query():
    assert jdbc_options("jdbc:x", "withdrawals")["dbtable"] == "withdrawals"
    assert jdbc_options("jdbc:x", "selected_clients")["dbtable"] == "selected_clients"
