"""Output paths for the jobs in the monthly run."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Workspace:
    """A root folder on shared storage through which the extraction, qualification and publishing jobs exchange data."""

    folder: str

    @property
    def raw(self) -> str:
        """Path to the ``RawStore``: cleaned text, raw tables by month, and the ingestion log."""
        return f"{self.folder}/raw"

    @property
    def extraction(self) -> str:
        """Path to the sector's versioned ``extract`` and ``partners`` CSV files."""
        return f"{self.folder}/extraction"

    @property
    def qualification(self) -> str:
        """Path to the versioned ``StoredRun``: leads, partners and rules."""
        return f"{self.folder}/qualification"

    @property
    def dossiers(self) -> str:
        """Path to the versioned lead profiles, links, rosters and groups."""
        return f"{self.folder}/dossiers"

    @property
    def lead_history(self) -> str:
        """Path to the monthly snapshots of scored leads."""
        return f"{self.folder}/lead_history"

    @property
    def lead_master(self) -> str:
        """Path to the ``LeadMaster``: every establishment that has ever been a lead."""
        return f"{self.folder}/lead_master"

    @property
    def delivery(self) -> str:
        """Path to the versioned sales segments and their index."""
        return f"{self.folder}/delivery"

    @property
    def serving(self) -> str:
        """Path to the versioned files backing the catalog tables that analysts query."""
        return f"{self.folder}/serving"

    @property
    def exports(self) -> str:
        """Path to call lists and other on-demand exports."""
        return f"{self.folder}/exports"

    @property
    def models(self) -> str:
        """Path to fitted weights, models and persona centroids."""
        return f"{self.folder}/models"

    @property
    def scratch_notes(self) -> str:
        """Path to the metadata recording which scratch tables each refresh owns."""
        return f"{self.folder}/scratch_notes"

    @property
    def campaigns(self) -> str:
        """Path to the per-campaign workspaces."""
        return f"{self.folder}/campaigns"

    def campaign(self, name: str) -> "Workspace":
        """Return the workspace of the named campaign."""
        return Workspace(f"{self.campaigns}/{name}")
