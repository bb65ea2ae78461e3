"""forgeplan: reconcile a project tracker with source-hosting catalogues and plan
documentation builds, as Spark DataFrame jobs.

Layout:

* ``sources``   typed readers for tracker, forge, inventory and file-tree inputs
* ``functions`` column expressions (version order, paths, text rewriting, decoding)
* ``operators`` DataFrame-to-DataFrame building blocks (matching, links, releases, docs, corpus)
* ``plans``     end-to-end jobs composed from operators (reconciliation, doc planning)
* ``sinks``     snapshot writers with safety checks (link table, markers, logs, store)
* ``streaming`` incremental versions of the release jobs over a tag stream
* ``queries``   one function per named job, taking ``(spark, root)`` where ``root`` holds the tables
"""

__version__ = "0.1.0"
