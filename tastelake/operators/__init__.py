"""DataFrame -> DataFrame operators.

* ``tables``     - the six lake table builders and the category/check-in unpackers
* ``business``   - ratings, rankings, chains, duplicates, visits, reconciliation
* ``reviews``    - latest versions and merges, per-business statistics, trends, bursts
* ``users``      - activity, histories, cohorts, elite years
* ``sessions``   - activity sessions split at time gaps
* ``checkins``   - check-in activity by day, weekday, month and hour
* ``hours``      - opening hours and questions over them
* ``text``       - lexicon sentiment, word counts, tf-idf, sketches
* ``similarity`` - near-duplicate texts (min-hash with exact Jaccard)
* ``graph``      - friend edges, reach, connected components, PageRank
* ``geo``        - proximity pairs, local rivals and k-means neighbourhoods
* ``linkage``    - places listed under several ids
* ``moments``    - ratings as they stood at a moment
* ``seasons``    - seasons of categories and unusual days
* ``journeys``   - sequences of categories that users visit
* ``lexicon``    - sentiment words learned from stars
* ``models``     - Spark ML text models and topic clusters
* ``quality``    - table checks, landing audit, NaN profile, validation, orphans
* ``ids``        - content-derived row ids
* ``sampling``   - leading samples by an explicit order
* ``ranking``    - global and per-group top-k
* ``sql``        - reference SQL (DuckDB dialect) used by the tests
"""
