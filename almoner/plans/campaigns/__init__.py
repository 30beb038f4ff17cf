"""Campaign reports outside the data mart: funnels, attribution, audiences and response scores."""
