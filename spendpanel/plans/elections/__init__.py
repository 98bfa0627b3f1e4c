"""Council seats by political bloc, and changes of majority between elections."""
