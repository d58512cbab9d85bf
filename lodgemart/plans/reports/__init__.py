"""The ten standard reports, the listing read model, and the jobs that publish them."""
