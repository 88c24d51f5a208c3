"""Read logs and model inputs, and write results so that interrupted jobs can be safely rerun."""
