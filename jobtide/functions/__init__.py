"""Column expressions: text cleaning, folding, salary grammars, JSON codecs."""
