"""Document scoring: repetition rules, language identification, likelihood and similarity to a target corpus."""
