"""admitlake: Spark jobs for self-reported graduate-admissions results.

The package turns stored listing pages and JSON payloads into a typed
``applicants`` table and answers the admissions questions over it.  Every
public function builds a lazy DataFrame plan; nothing is collected to the
driver except one-row aggregates used as parameters.

Sub-packages:

* ``functions`` - column expressions (dates, terms, scores, names, JSON).
* ``sources``   - table scans, JSON / JSON-lines readers and writers.
* ``operators`` - cleaning, extraction, name standardization, loading.
* ``plans``     - analytics questions, the report and whole jobs.
* ``streaming`` - restartable stream versions of the enrichment and refresh.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
