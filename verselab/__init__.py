"""verselab: Spark jobs for preparing, profiling and classifying song lyrics by genre.

The package is organised by what a piece of code takes and returns:

* ``sources``   - table schemas, readers, CSV sinks and work folders;
* ``functions`` - Column -> Column expressions (text cleaning, years, tokens, probabilities);
* ``operators`` - DataFrame -> DataFrame transformations (prepare, profile, sample, evaluate);
* ``ml``        - the model bundle: feature stages, three classifiers, save and load;
* ``plans``     - whole jobs that read a data folder and return a result DataFrame;
* ``streaming`` - Structured Streaming versions of the ingest and scoring jobs.
"""

__version__ = "0.1.0"
