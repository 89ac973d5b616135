"""The CMS import over JDBC, against an in-memory embedded Derby database.

Derby runs inside the test's JVM (no server, no port). The CMS rows are copied
from the small test tables into it, then read back with range-partitioned reads.
"""

from __future__ import annotations

import uuid

from compare import diff_rows
from topicpulse.sources import cms
from topicpulse.sources.tables import TableSet

JDBC_DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_import_over_jdbc_equals_import_from_tables(spark, sf_small):
    t = TableSet(spark, sf_small)
    url = f"jdbc:derby:memory:cms{uuid.uuid4().hex[:8]};create=true"
    sources = {"posts": t.posts, "post_term_links": t.post_term_links, "term_taxonomy": t.term_taxonomy,
               "term_names": t.term_names}
    for name, df in sources.items():
        table = cms.CMS_TABLES[name][0]
        df.write.jdbc(url, table, mode="overwrite", properties=JDBC_DRIVER)
    read = {name: cms.read_cms_jdbc(spark, url, JDBC_DRIVER, name, num_partitions=3) for name in sources}
    for name, df in read.items():
        assert df.schema == sources[name].schema
        assert diff_rows([tuple(r) for r in sources[name].collect()], [tuple(r) for r in df.collect()], tol=0) == []
    assert read["posts"].rdd.getNumPartitions() == 3
    via_jdbc = cms.import_taxonomy(read["posts"], read["post_term_links"], read["term_taxonomy"], read["term_names"])
    via_tables = cms.import_taxonomy(t.posts, t.post_term_links, t.term_taxonomy, t.term_names)
    assert diff_rows([tuple(r) for r in via_tables.collect()], [tuple(r) for r in via_jdbc.collect()], tol=0) == []
