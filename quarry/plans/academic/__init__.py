"""Reports, record views and checks over the enrolment extract."""
