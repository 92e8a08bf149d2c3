"""Table readers, text and SequenceFile I/O, versioned tables and the search-index loader."""
