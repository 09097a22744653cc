"""Road traffic: cleaning, congestion scores and maps, clusters and the density model."""
