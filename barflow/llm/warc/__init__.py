"""WARC archives with a two-level capture index.

Archive directory layout::

    warc/*.warc.gz     WARC/1.1 records, one gzip member each, so a record can be fetched with a single range read
    index/*.cdxj.gz    one line per capture, sorted by reversed-host URL key, in gzip blocks
    index/*.idx        sparse block index: first and last key, offset and length of each block
    manifest.json      key range of each index file; written last, so incomplete archives cannot be opened

Tasks write these files through PyArrow using unique file names. Only files reported by successful tasks are indexed,
so failed or duplicate task attempts do not affect query results.
"""

from barflow.llm.warc.archive import Archive, write_archive

__all__ = ["Archive", "write_archive"]
