"""Table-level operators: cleaning, availability, market reports, keywords,
neighborhoods and recommendations."""
